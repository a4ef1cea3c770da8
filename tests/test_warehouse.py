"""Warehouse tables, views and re-attachment."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe import schemas
from tallyframe.plans import jobs
from tallyframe.sources.warehouse import Warehouse

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def raw(spark, amounts, day=dt.date(2024, 1, 5)):
    rows = [(day, "Shop", "Food", None, "Card", Decimal(a), "f.pdf", T0) for a in amounts]
    return spark.createDataFrame(rows, schemas.RAW)


def fresh_root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"


def test_view_follows_fact_rebuilds(spark):
    wh = jobs.seed_warehouse(spark, fresh_root(), raw(spark, ["1.00", "2.00"]), raw(spark, []))
    jobs.build_star_schema(wh)
    views = jobs.build_marts(wh)
    assert views["expense_month"].first()["amount"] == Decimal("3.00")
    wh.publish({("raw", "expense"): raw(spark, ["5.00", "6.00"])})
    jobs.build_star_schema(wh)
    assert wh.read("datamarts", "expense_month").first()["amount"] == Decimal("11.00")


def test_reattach_creates_nothing_twice(spark):
    root = fresh_root()
    wh = jobs.seed_warehouse(spark, root, raw(spark, ["1.00"]), raw(spark, ["2.00"]))
    spark.sql(f"DROP TABLE IF EXISTS {wh.full_name('raw', 'expense')}")
    wh = Warehouse(spark, root).create()
    log_rows = spark.read.parquet(wh.log_path).count()
    Warehouse(spark, root).create()
    assert spark.read.parquet(wh.log_path).count() == log_rows
    assert wh.read("raw", "expense").agg(F.sum("amount")).first()[0] == Decimal("1.00")


def test_rejected_write_leaves_tables_unchanged(spark):
    wh = jobs.seed_warehouse(spark, fresh_root(), raw(spark, ["1.00"]), raw(spark, []))
    before = wh.location("raw", "expense")
    bad = jobs.LoadResult(tables={"expense": raw(spark, ["1.00", "1.00"]), "income": raw(spark, [])}, report=spark.createDataFrame([], "status string"))
    with pytest.raises(ValueError):
        jobs.commit_raw(wh, bad)
    assert wh.location("raw", "expense") == before
    assert wh.table("raw", "expense").count() == 1


def test_star_rebuild_replaces_and_repeats(spark):
    wh = jobs.seed_warehouse(spark, fresh_root(), raw(spark, ["1.00", "2.00", "2.00"]), raw(spark, ["4.00"]))
    wh.full_refresh("stage", "fact_expense", raw(spark, ["9.00"]).select(
        "txn_date", F.lit(None).cast("int").alias("payee_id"), F.lit(None).cast("int").alias("category_id"),
        F.lit(None).cast("int").alias("envelope_id"), "amount"))
    first = jobs.build_star_schema(wh)
    once = sorted(tuple(r) for r in first.facts["expense"].collect())
    second = jobs.build_star_schema(wh)
    assert sorted(tuple(r) for r in second.facts["expense"].collect()) == once
    assert len(once) == 3 and Decimal("9.00") not in [r[-1] for r in once]
    assert sorted(tuple(r) for r in wh.table("stage", "dim_payee").collect()) == [(1, "Shop")]


def test_check_sees_written_rows_and_can_refuse_the_switch(spark):
    wh = jobs.seed_warehouse(spark, fresh_root(), raw(spark, ["1.00"]), raw(spark, []))
    before = {t: wh.location("raw", t) for t in ("expense", "income")}
    log_rows = spark.read.parquet(wh.log_path).count()
    seen = {}

    def refuse(written):
        seen.update({name: df.count() for (_, name), df in written.items()})
        raise ValueError("refused")

    with pytest.raises(ValueError):
        wh.publish({("raw", "expense"): raw(spark, ["2.00", "3.00"]), ("raw", "income"): raw(spark, ["4.00"])},
                   check=refuse)
    assert seen == {"expense": 2, "income": 1}
    assert {t: wh.location("raw", t) for t in ("expense", "income")} == before
    assert spark.read.parquet(wh.log_path).count() == log_rows


def test_two_warehouses_keep_their_own_tables_and_views(spark):
    first = jobs.seed_warehouse(spark, fresh_root(), raw(spark, ["1.00", "2.00"]), raw(spark, []))
    second = jobs.seed_warehouse(spark, fresh_root(), raw(spark, ["5.00", "6.00"]), raw(spark, []))
    for wh in (first, second):
        jobs.build_star_schema(wh)
        jobs.build_marts(wh)
    for wh, total in ((first, "3.00"), (second, "11.00")):
        assert wh.table("raw", "expense").agg(F.sum("amount")).first()[0] == Decimal(total)
        assert wh.read("datamarts", "expense_month").first()["amount"] == Decimal(total)
