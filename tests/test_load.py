"""Loading batches: the traced reload sequence and a brute-force sequential check."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import load
from tallyframe.plans import jobs
from tallyframe import schemas

DAY = dt.date(2024, 1, 1)
KEYS = {"k1": (DAY, "Food", "Card", Decimal("1.00")), "k2": (DAY, "Food", "Card", Decimal("2.00")),
        "k3": (DAY, "Home", "", Decimal("3.00"))}


def parsed(spark, rows):
    return spark.createDataFrame(rows, schemas.PARSED)


def stamp(hour):
    return dt.datetime(2024, 2, 1, hour, tzinfo=dt.timezone.utc)


def row(f, seq, key, payee, amount=True):
    d, c, e, a = KEYS[key]
    return (f, seq, "expense", d, payee, c, None, e, a if amount else None)


def state(result):
    got = result.tables["expense"].collect()
    names = {v: k for k, v in KEYS.items()}
    return sorted((names[(r.txn_date, r.category, r.envelope, r.amount)], r.payee, r.source_file,
                   r.loaded_at.hour) for r in got)


def apply(spark, current, rows, files, hour):
    initial = {"expense": current, "income": spark.createDataFrame([], schemas.RAW)}
    batch = load.conform_raw(parsed(spark, rows))
    file_df = spark.createDataFrame([(f, f) for f in files], "source_file string, load_order string")
    result = jobs.load_files(initial, batch, file_df, jobs.load_time_literal(stamp(hour)))
    return jobs.commit_raw(None, result)


def test_reload_sequence(spark):
    empty = spark.createDataFrame([], schemas.RAW)
    r1 = apply(spark, empty, [row("A", 1, "k1", "Ann"), row("A", 2, "k2", "Bob"), row("A", 3, "k1", "Cid")], ["A"], 1)
    assert state(r1) == [("k1", "Cid", "A", 1), ("k2", "Bob", "A", 1)]
    assert r1.report.filter("table_name = 'expense'").first()["rows_written"] == 2
    r2 = apply(spark, r1.tables["expense"], [row("B", 1, "k2", None), row("B", 2, "k3", "Dee")], ["B"], 2)
    assert state(r2) == [("k1", "Cid", "A", 1), ("k2", None, "B", 1), ("k3", "Dee", "B", 2)]
    r3 = apply(spark, r2.tables["expense"], [row("B", 1, "k3", "Dee")], ["B"], 3)
    assert state(r3) == [("k1", "Cid", "A", 1), ("k3", "Dee", "B", 3)]
    r4 = apply(spark, r3.tables["expense"], [row("A", 1, "k1", "Eve", amount=False)], ["A"], 4)
    assert state(r4) == state(r3)
    assert r4.report.filter("table_name = 'expense'").first()["status"] == "rejected"
    r5 = apply(spark, r3.tables["expense"], [], ["A"], 5)
    assert state(r5) == [("k3", "Dee", "B", 3)]
    assert r5.report.filter("table_name = 'expense'").first()["rows_written"] == 0


def sequential(initial, batches, order, load_time):
    """Brute force: load the files one at a time, as a single-file loader does."""
    table = {r[:4]: dict(payee=r[4], description=r[5], source_file=r[6], loaded_at=r[7]) for r in initial}
    for f in order:
        rows = [r for r in batches if r[0] == f]
        if any(r[3] is None for r in rows) or any(r[8] is None for r in rows if r[2] == "expense"):
            continue
        table = {k: v for k, v in table.items() if v["source_file"] != f}
        last = {}
        for r in sorted((r for r in rows if r[2] == "expense"), key=lambda r: r[1]):
            last[(r[3], r[5] or "", r[7] or "", r[8])] = r
        for key, r in last.items():
            if key in table:
                table[key].update(payee=r[4], description=r[6], source_file=f)
            else:
                table[key] = dict(payee=r[4], description=r[6], source_file=f, loaded_at=load_time)
    return sorted((*k, v["payee"], v["description"], v["source_file"], v["loaded_at"]) for k, v in table.items())


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_many_files_equal_sequential_loading(spark, seed):
    rng = random.Random(seed)
    files = [f"f{i}" for i in range(6)]
    days = [dt.date(2024, 1, d) for d in (1, 2)]
    amounts = [Decimal("1.00"), Decimal("2.00")]
    old = dt.datetime(2023, 1, 1)
    initial = {}
    for _ in range(8):
        key = (rng.choice(days), rng.choice(["", "Food"]), rng.choice(["", "Card"]), rng.choice(amounts))
        initial[key] = (*key, rng.choice(["x", None]), None, rng.choice(files + ["gone"]), old)
    batches = []
    for f in files:
        for seq in range(rng.randint(0, 5)):
            batches.append((f, seq + 1, rng.choice(["expense", "income"]),
                            None if rng.random() < 0.04 else rng.choice(days), rng.choice(["p1", "p2", None]),
                            rng.choice([None, "Food"]), rng.choice(["d", None]), rng.choice([None, "Card"]),
                            None if rng.random() < 0.04 else rng.choice(amounts)))
    order = sorted(files, key=lambda f: rng.random())
    load_time = dt.datetime(2024, 6, 1)
    expected = sequential(initial.values(), batches, order, load_time)

    init_df = spark.createDataFrame(
        [(k[0], v[4], k[1], v[5], k[2], k[3], v[6], v[7]) for k, v in initial.items()], schemas.RAW
    )
    batch_df = load.conform_raw(spark.createDataFrame(batches, schemas.PARSED))
    file_df = spark.createDataFrame([(f, i) for i, f in enumerate(order)], "source_file string, load_order int")
    result = jobs.load_files({"expense": init_df, "income": spark.createDataFrame([], schemas.RAW)}, batch_df,
                             file_df, F.lit(load_time).cast("timestamp"))
    got = sorted(
        (r.txn_date, r.category, r.envelope, r.amount, r.payee, r.description, r.source_file, r.loaded_at)
        for r in result.tables["expense"].collect()
    )
    assert got == expected


def test_route_by_kind_rejects_unknown_kind(spark):
    with pytest.raises(ValueError):
        load.route_by_kind(parsed(spark, []), "transfer")
    no_kind = parsed(spark, [row("A", 1, "k1", "Ann")]).drop("kind")
    assert load.route_by_kind(no_kind, "expense").count() == 0
