"""Loading statements end to end, against loading them one at a time."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tallyframe import schemas
from tallyframe.plans import jobs
from tallyframe.schemas import KINDS, RAW_COLUMNS

TIME = jobs.load_time_literal
NOW = dt.datetime(2027, 1, 1)
HEADER = [("Дата", 10), ("Контрагент", 60), ("Категория", 120), ("Описание", 180), ("Наличность", 240), ("Сумма", 300)]
LISTING = "key string, size long, last_modified timestamp"


def statement(name, *rows, title="Расход"):
    """Words of a made-up statement with one table; each row is (date, payee, amount)."""
    words = [(title, 10, 20), *[(text, x, 40) for text, x in HEADER]]
    for i, (date, payee, amount) in enumerate(rows):
        words += [(date, 10, 60 + 30 * i), (payee, 60, 60 + 30 * i), ("Карта", 240, 60 + 30 * i), (amount, 300, 60 + 30 * i)]
    return [(name, 1, i + 1, text, float(x), float(top)) for i, (text, x, top) in enumerate(words)]


#: Made-up statements, oldest first: b takes over a row of a; c has an impossible date and d no amount.
STATEMENTS = {
    "a": statement("a", ("01.02.2024", "Лавка", "5,00 ₽"), ("02.02.2024", "Кафе", "7,00 ₽")), "b": statement("b", ("01.02.2024", "Рынок", "5,00 ₽")),
    "c": statement("c", ("31.02.2024", "Лавка", "1,00 ₽")), "d": statement("d", ("05.02.2024", "Лавка", "много")),
    "e": statement("e", ("06.02.2024", "Работа", "90,00 ₽"), title="Доход")}


@pytest.fixture(scope="module")
def words(spark):
    return spark.createDataFrame([w for s in STATEMENTS.values() for w in s], schemas.WORDS).checkpoint()


def listing(spark, *keys):
    return spark.createDataFrame([(k, 1, dt.datetime(2024, 3, 1 + ord(k) - ord("a"))) for k in keys], LISTING)


def warehouse(spark):
    empty = spark.createDataFrame([], schemas.RAW)
    return jobs.seed_warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), empty, empty)


def stored(wh):
    return {k: sorted(map(str, wh.table(*jobs.RAW_TABLES[k]).select(*RAW_COLUMNS).collect())) for k in KINDS}


def test_archive_equals_single_statements_in_order(spark, words):
    single, archive = warehouse(spark), warehouse(spark)
    for key in "abe":
        loaded = {r.table_name: r.rows_written for r in jobs.ingest_latest_statement(listing(spark, key), words, single, TIME(NOW)).collect()}
        assert loaded == {"expense": {"a": 2, "b": 1, "e": 0}[key], "income": int(key == "e")}
    jobs.ingest_statement_archive(listing(spark, *"edcba"), words, {}, TIME(NOW), archive)
    assert stored(archive) == stored(single)
    assert {r.payee for r in archive.table("raw", "expense").collect()} == {"Рынок", "Кафе"}
    refused = {(r.source_file, r.table_name): (r.reason, r.bad_rows, r.first_bad_row_seq) for r in archive.table(*jobs.REFUSED_FILES).collect()}
    assert refused == {("c", "expense"): ("null_date", 1, 1), ("c", "income"): ("null_date", 1, 1), ("d", "expense"): ("null_amount", 1, 1)}


def test_newest_statement_alone_is_loaded_or_refused(spark, words):
    wh = warehouse(spark)
    with pytest.raises(ValueError, match="empty"):
        jobs.ingest_latest_statement(listing(spark, "a").limit(0), words, wh, TIME(NOW))
    with pytest.raises(ValueError, match="'c'"):
        jobs.ingest_latest_statement(listing(spark, *"abc"), words, wh, TIME(NOW))
    assert stored(wh) == {"expense": [], "income": []}
    assert [r.table_name for r in jobs.ingest_latest_statement(listing(spark, *"abcd"), words, wh, TIME(NOW)).collect()] == ["income"]
    assert [tuple(r)[:4] for r in wh.table(*jobs.REFUSED_FILES).select("source_file", "table_name", "reason", "bad_rows").collect()] == [("d", "expense", "null_amount", 1)]
    jobs.ingest_latest_statement(listing(spark, *"ab"), words, wh, TIME(NOW))
    assert [(r.payee, r.amount) for r in wh.table("raw", "expense").collect()] == [("Рынок", Decimal(5))]
