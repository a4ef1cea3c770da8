"""Star schema, marts and the declared checks on a hand-traced ledger."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe import schemas
from tallyframe.operators import marts, quality, star
from tallyframe.plans import jobs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
EXPENSE = [
    ("2024-01-05", "Shop", "Food", "Card", "10.00"),
    ("2024-01-05", "Shop", "Food", "Card", "20.00"),
    ("2024-01-20", "Once", "Food, Home", "", "5.50"),
    ("2024-03-01", "A, B", "taxi", "", "7.00"),
    ("2024-03-01", "A, B", "taxi", "Cash", "7.00"),
    ("2024-03-01", None, "Ёлка", "Safe", "7.00"),
    ("2024-03-02", None, "Ёлка", "Card", "1.00"),
]
INCOME = [
    ("2024-01-10", "Firm", "Pay", "Card", "100.00"),
    ("2024-02-10", "Firm", "Pay", "Card", "100.00"),
    ("2024-02-11", "Once", "Gift", "Cash", "3.00"),
]


def raw(spark, rows):
    data = [(dt.date.fromisoformat(d), p, c, None, e, Decimal(a), "f.pdf", T0) for d, p, c, e, a in rows]
    return spark.createDataFrame(data, schemas.RAW)


@pytest.fixture(scope="module")
def built(spark):
    e, i = raw(spark, EXPENSE), raw(spark, INCOME)
    return jobs.star_schema(e, i), e, i


def test_dimensions(built):
    schema, _, _ = built
    assert sorted(tuple(r) for r in schema.dims.payee.collect()) == [(1, "Firm"), (2, "Shop")]
    assert sorted(tuple(r) for r in schema.dims.category.collect()) == [(1, "Food"), (2, "Pay")]
    assert sorted(tuple(r) for r in schema.dims.envelope.collect()) == [(1, ""), (2, "Card")]


def test_fact_ids(built):
    schema, _, _ = built
    got = sorted(((r.txn_date.isoformat(), str(r.amount), r.payee_id, r.category_id, r.envelope_id)
                  for r in schema.facts["expense"].collect()), key=repr)
    expected = sorted([
        ("2024-01-05", "10.00", 2, 1, 2), ("2024-01-05", "20.00", 2, 1, 2), ("2024-01-20", "5.50", None, 1, 1),
        ("2024-03-01", "7.00", None, None, 1), ("2024-03-01", "7.00", None, None, None),
        ("2024-03-01", "7.00", None, None, None), ("2024-03-02", "1.00", None, None, 2),
    ], key=repr)
    assert got == expected
    income = sorted(((r.payee_id, r.category_id, r.envelope_id) for r in schema.facts["income"].collect()),
                    key=repr)
    assert income == sorted([(1, 2, 2), (1, 2, 2), (None, None, None)], key=repr)


def test_marts(built):
    schema, e, i = built
    day = [(r.txn_date.isoformat(), str(r.amount)) for r in marts.expense_day(schema.facts["expense"]).collect()]
    assert day == [("2024-01-05", "30.00"), ("2024-01-20", "5.50"), ("2024-03-01", "21.00"), ("2024-03-02", "1.00")]
    month = [(r.txn_month, str(r.amount)) for r in marts.month_totals(schema.facts["expense"]).collect()]
    assert month == [(1, "35.50"), (3, "22.00")]
    inc = [(r.txn_month, str(r.amount)) for r in marts.month_totals(schema.facts["income"]).collect()]
    assert inc == [(1, "100.00"), (2, "103.00")]


def tables_of(schema):
    t = {f"dim_{d}": schema.dims.table(d) for d in star.DIMENSIONS}
    t.update({f"fact_{k}": schema.facts[k] for k in ("expense", "income")})
    t["expense_day"] = marts.expense_day(schema.facts["expense"])
    t["expense_month"] = marts.month_totals(schema.facts["expense"])
    t["income_month"] = marts.month_totals(schema.facts["income"])
    return t


def failing(tables):
    return {(r.model, r.check, r.target) for r in quality.quality_report(tables).collect() if not r.passed}


def test_all_48_checks_pass(built):
    schema, _, _ = built
    report = quality.quality_report(tables_of(schema)).collect()
    assert len(report) == 48 and all(r.passed for r in report)


def test_dirty_variants_fire(spark, built):
    schema, _, _ = built
    t = tables_of(schema)
    fact = t["fact_expense"]
    dirty = dict(t, fact_expense=fact.withColumn("txn_date", F.lit(None).cast("date")))
    assert ("fact_expense", "not_null", "txn_date") in failing(dirty)
    dirty = dict(t, dim_payee=t["dim_payee"].unionByName(spark.createDataFrame([(3, "Firm")], "payee_id int, payee string")))
    assert ("dim_payee", "unique", "payee") in failing(dirty)
    dirty = dict(t, expense_month=t["expense_month"].unionByName(t["expense_month"].limit(1)))
    assert ("expense_month", "unique_combination", "txn_year,txn_month") in failing(dirty)
    dirty = dict(t, income_month=t["income_month"].withColumn("txn_month", F.lit(13)))
    assert ("income_month", "between", "txn_month") in failing(dirty)
    zero = fact.withColumn("amount", F.lit(0).cast("decimal(12,2)"))
    got = failing(dict(t, fact_expense=zero))
    assert {("fact_expense", "between", "amount"), ("fact_expense", "expression", "*")} <= got
    dirty = dict(t, fact_expense=fact.withColumn("payee_id", F.lit(99)))
    assert ("fact_expense", "relationships", "payee_id") in failing(dirty)


def test_contract_rejects_repeated_raw_key(spark):
    e = raw(spark, EXPENSE[:1] + EXPENSE[:1])
    with pytest.raises(ValueError):
        quality.require_contract(e.withColumn("row_seq", F.lit(0)), jobs.STORED_RAW, ["row_seq"], "raw.expense")


def test_threshold_is_per_table(spark):
    e = raw(spark, [("2024-01-01", "Solo", "Food", "", "1.00")])
    i = raw(spark, [("2024-01-01", "Solo", "Pay", "", "1.00")])
    assert star.recurring_names(e, i).filter("column_name = 'payee'").count() == 0


def test_collation_changes_only_the_order(spark):
    e = raw(spark, [("2024-01-01", p, "Food", "", "1.00") for p in ("b", "b", "B", "B", "a", "a")])
    i = raw(spark, [])
    binary = [r.name for r in star.surrogate_keys(e, i).filter("column_name = 'payee'").orderBy("id").collect()]
    assert binary == ["B", "a", "b"]
    folded = star.surrogate_keys(e, i, collation="UNICODE").filter("column_name = 'payee'").orderBy("id").collect()
    assert [r.name for r in folded] == ["a", "b", "B"]


def test_range_numbering_equals_single_window(spark):
    names = spark.createDataFrame(
        [(c, f"n{i:04d}") for c in ("payee", "envelope") for i in range(0, 300, 3)], "column_name string, name string"
    )
    small = star.number_in_order(names, "column_name", "name")
    large = star.number_in_order(names, "column_name", "name", single_task_limit=10)
    def as_set(df):
        return sorted(tuple(r) for r in df.select("column_name", "name", "id").collect())

    assert as_set(small) == as_set(large)
    ids = sorted(r.id for r in large.filter("column_name = 'payee'").collect())
    assert ids == list(range(1, 101))
