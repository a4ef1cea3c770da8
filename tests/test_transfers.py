"""Transfers between envelopes and the balances that follow, on made-up statements."""

import datetime as dt
import tempfile
from decimal import Decimal

from tallyframe import schemas
from tallyframe.operators import marts
from tallyframe.plans import jobs, transfers
from tallyframe.sources.warehouse import Warehouse

HEADER = [("Дата", 10), ("Контрагент", 60), ("Категория", 120), ("Описание", 180), ("Наличность", 240), ("Сумма", 300)]


def statement(name, sections):
    """Made-up words: each section has a title and rows of (date, category, envelope labels, amount)."""
    words, top = [], 20
    for title, rows in sections:
        words += [(title, 10, top), *[(text, x, top + 20) for text, x in HEADER]]
        top += 50
        for date, category, labels, amount in rows:
            words += [(date, 10, top), (category, 120, top), (amount, 300, top)]
            words += [(label, 240, top + 5 * i) for i, label in enumerate(labels)]
            top += 40
    return [(name, 1, i + 1, text, float(x), float(top)) for i, (text, x, top) in enumerate(words)]


def test_transfers_load_once_and_bad_statements_are_refused(spark):
    moved = ("02.02.2024", "Перевод", ("Карта", "Вклад"), "30,00 ₽")
    words = [
        *statement("old", [("Расход", [("01.02.2024", "Еда", ("Карта",), "5,00 ₽")]), ("Переводы", [moved, ("03.02.2024", "Перевод", ("Вклад", "Карта"), "10,00 ₽")])]),
        *statement("new", [("Переводы", [moved])]), *statement("bad", [("Переводы", [("04.02.2024", "Перевод", ("Карта",), "много")])]),
        *statement("unlisted", [("Переводы", [("05.02.2024", "Перевод", ("Карта",), "1,00 ₽")])])]
    listing = spark.createDataFrame([(k, 1, dt.datetime(2024, 3, d)) for k, d in (("new", 3), ("old", 2), ("bad", 4))],
                                    "key string, size long, last_modified timestamp")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")).create()
    for _ in range(2):
        found = transfers.ingest_transfers(listing, spark.createDataFrame(words, schemas.WORDS), warehouse)
        assert sorted((r.txn_date.day, r.envelope, r.amount, r.source_file) for r in found.collect()) == [
            (2, "Карта → Вклад", Decimal(30), "new"), (3, "Вклад → Карта", Decimal(10), "old")]
    refused = warehouse.table(*jobs.REFUSED_FILES).select("source_file", "table_name", "reason").distinct().collect()
    assert [tuple(r) for r in refused] == [("bad", "transfer", "null_amount")]


def test_balances_fill_quiet_months_and_transfers_cancel_out(spark):
    def rows(*found):
        return spark.createDataFrame([(dt.date.fromisoformat(d), e, Decimal(a)) for d, e, a in found], "txn_date date, envelope string, amount decimal(12,2)")

    income = rows(("2023-11-05", "Card", 100))
    expense = rows(("2023-12-31", "Card → Shop", 30), ("2024-02-01", "", 5))
    moves = rows(("2023-11-30", "Card → Safe", 50), ("2024-01-02", "Safe", 7))
    found = {(r.envelope, str(r.month)[:7]): tuple(map(int, tuple(r)[2:])) for r in marts.envelope_balances(expense, income, moves).collect()}
    assert found == {
        ("Card", "2023-11"): (100, 50, 50), ("Card", "2023-12"): (0, 30, 20), ("Card", "2024-01"): (0, 0, 20), ("Card", "2024-02"): (0, 0, 20),
        ("Safe", "2023-11"): (50, 0, 50), ("Safe", "2023-12"): (0, 0, 50), ("Safe", "2024-01"): (7, 7, 50), ("Safe", "2024-02"): (0, 0, 50),
        ("", "2024-02"): (0, 5, -5)}
    assert marts.envelope_balances(*[t.limit(0) for t in (expense, income, moves)]).count() == 0
