"""Recorded loads against loading the batches one after another in plain Python."""

import datetime as dt
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from tallyframe import schemas
from tallyframe.plans import jobs, upkeep
from tallyframe.schemas import KINDS, RAW_COLUMNS
from tallyframe.sources.warehouse import MONTHS

OLD = dt.datetime(2020, 1, 1)
NOW = dt.datetime(2027, 1, 1)
FILES = ["a", "b", "c", "d", "e"]


def made_up():
    """Batches of few keys, made up so that they overwrite and reload each other; b lacks an amount and d a date."""
    rng = random.Random(11)

    def day():
        return dt.date(2023, rng.choice([11, 12]), rng.choice([1, 2]))

    raw = {k: {} for k in KINDS}
    for kind in KINDS:
        for _ in range(12):
            key = day(), "Food", rng.choice(["Card", "Cash"]), Decimal(rng.choice(["0.00", "1.50", "2.00"]))
            raw[kind][key] = rng.choice(["Old shop", None]), None, rng.choice([*FILES, "gone"]), OLD
        raw[kind][dt.date(2021, 5, 5), "Rent", "Card", Decimal("9.00")] = "Landlord", None, "gone", OLD
    parsed = []
    for file in FILES:
        for seq in range(9):
            parsed.append((file, seq, rng.choice(KINDS), day(), f"Shop {file}{seq}", "Food", None, rng.choice(["Card", "Cash"]), Decimal(rng.choice(["0.00", "1.50", "2.00"]))))
    parsed.append(("b", 20, "income", dt.date(2023, 11, 1), None, None, None, None, None))
    parsed.append(("d", 20, "expense", None, None, None, None, None, Decimal("1.00")))
    return raw, parsed


def one_by_one(raw, parsed):
    """State of both tables after each load, and what it did."""
    tables, states, history = {k: dict(raw[k]) for k in KINDS}, [{k: dict(raw[k]) for k in KINDS}], {}
    for no, file in enumerate(FILES, 1):
        rows = [r for r in parsed if r[0] == file]
        for kind in KINDS:
            refused = any(r[3] is None for r in rows) or any(r[8] is None for r in rows if r[2] == kind)
            deleted = inserted = taken = 0
            if not refused:
                table = tables[kind]
                for key in [k for k, row in table.items() if row[2] == file]:
                    del table[key]
                    deleted += 1
                last = {(r[3], r[5] or "", r[7] or "", r[8]): r for r in sorted(rows, key=lambda r: r[1]) if r[2] == kind}
                for key, r in last.items():
                    taken += key in table
                    inserted += key not in table
                    table[key] = r[4], r[6], file, table[key][3] if key in table else NOW
            history[file, kind] = (no, "rejected" if refused else "loaded", deleted, inserted, taken, len(tables[kind]), sum(k[3] for k in tables[kind]))
        states.append({k: dict(tables[k]) for k in KINDS})
    return states, history


def plain(frame):
    return {(r.txn_date, r.category, r.envelope, r.amount): (r.payee, r.description, r.source_file, r.loaded_at) for r in frame.collect()}


@pytest.fixture(scope="module")
def loaded(spark):
    raw, parsed = made_up()
    frames = {k: spark.createDataFrame([(d, row[0], c, row[1], e, a, row[2], row[3]) for (d, c, e, a), row in raw[k].items()], schemas.RAW) for k in KINDS}
    warehouse = jobs.seed_warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), frames["expense"], frames["income"], MONTHS)
    upkeep.store_marts(warehouse)
    before = {k: warehouse.location("raw", k) for k in KINDS}
    recorded = upkeep.recorded_load(warehouse, spark.createDataFrame(parsed, schemas.PARSED), jobs.load_time_literal(NOW))
    return warehouse, recorded, before, *one_by_one(raw, parsed)


def test_history_is_that_of_single_loads(loaded):
    _, recorded, _, _, history = loaded
    found = {(r.source_file, r.table_name): tuple(r)[2:] for r in recorded.history.select(
        "source_file", "table_name", "load_no", "status", "deleted", "inserted", "taken_over", "rows_after", "amount_after").collect()}
    assert found == history
    assert all(sum(h[i] for h in history.values()) for i in (2, 3, 4))


def test_untouched_month_stays_in_place(loaded):
    warehouse, _, before, _, _ = loaded
    old = [place for place in before["expense"].split("{")[1].rstrip("}").split(",") if "=2021-05" in place]
    assert old and old[0] in warehouse.location("raw", "expense")


def test_marts_follow_the_changes(loaded):
    warehouse, recorded, _, states, _ = loaded
    moved = upkeep.update_marts(warehouse, recorded.changes).collect()
    wanted = defaultdict(lambda: [None, None, 0])
    for i, state in ((0, states[0]), (1, states[-1])):
        for mart, kind, monthly in (("expense_day", "expense", False), ("expense_month", "expense", True), ("income_month", "income", True)):
            for date, _, _, amount in state[kind]:
                total = wanted[mart, date.year, date.month, None if monthly else date]
                total[i] = (total[i] or 0) + amount
                total[2] += i
    assert {tuple(r)[:4]: list(r)[4:] for r in moved} == wanted
    stored = {r.period: r.amount for r in warehouse.table("datamarts", "expense_day_stored").collect()}
    assert stored == {k[3]: v[1] for k, v in wanted.items() if k[0] == "expense_day" and v[2]}


def test_every_earlier_state_reads_back(loaded):
    """Runs last: it removes the older states."""
    warehouse, recorded, _, states, _ = loaded
    for no, state in enumerate(states):
        found = upkeep.raw_as_of(recorded, no)
        assert {k: plain(found[k]) for k in KINDS} == state
    kept = upkeep.forget_before(warehouse, recorded, 3)
    for no in (3, 4, 5):
        assert {k: plain(f) for k, f in upkeep.raw_as_of(kept, no).items()} == states[no]
    assert {k: plain(warehouse.table("raw", k).select(RAW_COLUMNS)) for k in KINDS} == states[-1]


def test_members_keep_their_ids(spark):
    def raw(payees):
        rows = [(dt.date(2024, 1, i + 1), p, "Food", None, "Card", Decimal(n + 1), "f", OLD) for i, p in enumerate(payees) for n in range(2)]
        return spark.createDataFrame(rows, schemas.RAW)

    warehouse = jobs.seed_warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), raw(["Bakery", "Deli"]), raw([]))
    upkeep.update_star_schema(warehouse)
    for _ in range(2):  # the second time changes nothing
        warehouse.publish({("raw", "expense"): raw(["Cafe", "Deli", "Arcade"])})
        members = upkeep.update_star_schema(warehouse)
        found = {r.name: (r.id, r.active) for r in members.filter("column_name = 'payee'").collect()}
        assert found == {"Bakery": (1, False), "Deli": (2, True), "Arcade": (3, True), "Cafe": (4, True)}
        assert sorted(r.payee_id for r in warehouse.table("stage", "fact_expense").collect()) == [2, 2, 3, 3, 4, 4]
