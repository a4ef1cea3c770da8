"""End-to-end jobs: loading statements into the raw layer, rebuilding the star
schema and publishing the marts.

Loading many files reproduces loading them one at a time in order
(:func:`tallyframe.operators.load.apply_file_loads`) without a loop over files
on the driver; only file names and counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import marts, star
from tallyframe.operators.layout import StatementLayout
from tallyframe.operators.load import (
    apply_file_loads,
    batch_status,
    conform_raw,
    rows_written,
)
from tallyframe.operators.quality import TableContract, require_contract
from tallyframe.profile import DEFAULT_PROFILE, LayoutProfile
from tallyframe.schemas import KINDS, RAW_COLUMNS, RAW_KEY
from tallyframe.sources.objects import decode_word_dumps, latest_object
from tallyframe.sources.warehouse import MONTHS, YEARS, Change, Warehouse, period

RAW_TABLES = {"expense": ("raw", "expense"), "income": ("raw", "income")}
FACT_TABLES = {"expense": ("stage", "fact_expense"), "income": ("stage", "fact_income")}
STORED_RAW = TableContract(not_null=("txn_date", "category", "envelope", "amount", "source_file", "loaded_at"))
STORED_FACT = TableContract(not_null=("txn_date", "amount"), key=())
DIMENSION_CONTRACTS = {
    d: TableContract(not_null=(f"{d}_id", d), key=(f"{d}_id",), decimal_columns={}) for d in star.DIMENSIONS
}


def load_time_literal(when: dt.datetime) -> Column:
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return F.lit(when).cast("timestamp")


@dataclass
class LoadResult:
    """Final raw tables and the per-file, per-table load report."""

    tables: dict[str, DataFrame]
    report: DataFrame

    def union(self) -> DataFrame:
        return self.tables["expense"].select(F.lit("expense").alias("table_name"), *RAW_COLUMNS).unionByName(
            self.tables["income"].select(F.lit("income").alias("table_name"), *RAW_COLUMNS)
        )


def load_files(
    initial: dict[str, DataFrame],
    conformed: DataFrame,
    files: DataFrame,
    load_time: Column,
    refused: DataFrame | None = None,
    periods: dict[str, tuple[str, ...]] | None = None,
) -> LoadResult:
    """Apply every file of ``files`` (source_file, load_order) in load order.

    ``conformed`` holds the conformed rows of all files. A file with a NULL
    date is rejected for both tables, a NULL amount rejects it for that row's
    table; rejected files change nothing. ``refused`` (source_file)
    names undecodable documents, which are rejected for both tables.
    ``periods`` (years or months, by kind) limits the resulting tables; files are still judged by all their rows.
    """
    status = batch_status(conformed, files)
    if refused is not None:
        gone = F.col("_refused").isNotNull()
        extra = refused.select("source_file", F.lit("undecodable").alias("_refused")).distinct()
        status = status.join(extra, "source_file", "left").select(
            "source_file",
            "table_name",
            F.when(gone, F.lit("rejected")).otherwise(F.col("status")).alias("status"),
            F.coalesce(F.col("_refused"), F.col("reason")).alias("reason"),
            F.when(gone, F.lit(0)).otherwise(F.col("bad_rows")).alias("bad_rows"),
            F.when(~gone, F.col("first_bad_row_seq")).alias("first_bad_row_seq"),
        )
    status = status.checkpoint(eager=True)
    ordered = files.select("source_file", "load_order")
    tables = {}
    for kind in KINDS:
        per_table = ordered.join(status.filter(F.col("table_name") == F.lit(kind)), "source_file")
        rows = (initial[kind], conformed) if periods is None else [in_periods(df, periods[kind]) for df in (initial[kind], conformed)]
        tables[kind] = apply_file_loads(*rows, per_table, kind, load_time)
    report = rows_written(conformed, status)
    return LoadResult(tables=tables, report=report.join(status.drop("status"),
                                                        ["source_file", "table_name"]))


def _require_stored_raw(tables: dict[str, DataFrame]) -> None:
    for kind, df in tables.items():
        require_contract(df.withColumn("row_seq", F.lit(0)), STORED_RAW, ["row_seq"], f"raw.{kind}")


#: Files that loads refused, with table, reason, rows to blame and time; every load adds a part to it in the switch that stores its rows.
REFUSED_FILES = ("raw", "refused_files")


def refused_by(report: DataFrame) -> dict[tuple[str, str], Change]:
    """The refusals of a load report, as a change that adds them to those of earlier loads."""
    refused = report.filter(F.col("status") == "rejected").withColumn("refused_at", F.current_timestamp())
    return {REFUSED_FILES: Change(refused, part=F.lit(uuid.uuid4().hex))}


def _publish_raw(warehouse: Warehouse, tables: dict[str, DataFrame], report: DataFrame) -> dict[str, DataFrame]:
    """Write the raw tables once, check the written versions, then switch them together."""
    kinds = {RAW_TABLES[k]: k for k in tables}
    locations = warehouse.publish(
        {RAW_TABLES[k]: df for k, df in tables.items()} | refused_by(report),
        check=lambda written: _require_stored_raw({kinds[t]: df for t, df in written.items() if t in kinds}),
    )
    return {k: warehouse.spark.read.parquet(locations[RAW_TABLES[k]]) for k in tables}


def commit_raw(warehouse: Warehouse | None, result: LoadResult) -> LoadResult:
    """Validate both raw tables and publish them together; return them as stored."""
    if warehouse is None:
        checked = {k: v.checkpoint(eager=True) for k, v in result.tables.items()}
        _require_stored_raw(checked)
        return LoadResult(tables=checked, report=result.report)
    report = result.report.checkpoint(eager=True)
    return LoadResult(tables=_publish_raw(warehouse, result.tables, report), report=report)


def touched_periods(warehouse: Warehouse, current: dict[str, DataFrame], conformed: DataFrame, files: DataFrame) -> dict[str, tuple[str, ...]]:
    """For each raw table, the stored parts that loading ``files`` can change: those of their rows and of the rows they own now."""
    part = period(warehouse.grain(*RAW_TABLES["expense"])).alias("part")
    written = conformed.filter(F.col("txn_date").isNotNull()).select("kind", part)
    for kind in KINDS:
        owned = current[kind].join(files.select("source_file").distinct(), "source_file", "left_semi")
        written = written.unionByName(owned.select(F.lit(kind).alias("kind"), part))
    found = written.distinct().collect()  # one short row per table and year or month
    return {kind: tuple(sorted(r["part"] for r in found if r["kind"] == kind)) for kind in KINDS}


def in_periods(rows: DataFrame, periods: tuple[str, ...]) -> DataFrame:
    """Rows of the given years or periods. The range on the date itself lets the scan skip other files."""
    if not periods:
        return rows.filter(F.lit(False))
    by_month = len(periods[0]) == len(MONTHS)
    from_day, last = (F.to_date(F.lit(f"{p}-01" if by_month else f"{p}-01-01")) for p in (min(periods), max(periods)))
    in_range = (F.col("txn_date") >= from_day) & (F.col("txn_date") < F.add_months(last, 1 if by_month else 12))
    return rows.filter(in_range & F.substring(F.col("txn_date").cast("string"), 1, len(periods[0])).isin(*periods))


def load_into(
    warehouse: Warehouse,
    conformed: DataFrame,
    files: DataFrame,
    load_time: Column,
    refused: DataFrame | None = None,
) -> LoadResult:
    """Load files into the stored raw tables, rewriting only the periods that they change.

    The report of refused files is stored in the same switch.
    """
    current = {k: warehouse.table(*RAW_TABLES[k]) for k in KINDS}
    periods = touched_periods(warehouse, current, conformed, files)
    return publish_periods(warehouse, load_files(current, conformed, files, load_time, refused, periods), periods)


def publish_periods(warehouse: Warehouse, result: LoadResult, periods: dict[str, tuple[str, ...]],
                    further: dict[tuple[str, str], DataFrame | Change] | None = None, markers: tuple[str, ...] = ()) -> LoadResult:
    """Store the given periods of both raw tables, with the refusals of the report."""
    report = result.report.checkpoint(eager=True)
    kinds = {RAW_TABLES[k]: k for k in KINDS}
    warehouse.publish({RAW_TABLES[k]: Change(result.tables[k], periods[k]) for k in KINDS} | refused_by(report) | (further or {}), markers,
                      check=lambda written: _require_stored_raw({kinds[t]: df for t, df in written.items() if t in kinds}))
    return LoadResult(tables={k: warehouse.table(*RAW_TABLES[k]) for k in KINDS}, report=report)


def load_arrivals(
    warehouse: Warehouse,
    stream: str,
    batch: int,
    parsed: DataFrame,
    files: DataFrame,
    load_time: Column,
    markers: tuple[str, ...] = (),
) -> LoadResult:
    """Add parsed rows that a stream brings to those that it brought before.

    The raw tables afterwards are those of loading every file of the stream once and whole, in load order, whatever
    batches its rows came in. To this end the stream keeps its rows, its files (source_file, load_order) and the raw tables as
    they were before its first batch; the latter share their storage with the raw tables. Only the periods that the files of this batch touch are
    computed again. While a stream runs, nothing else may load into the raw tables.
    """
    rows_table, files_table = (("raw", f"stream_{what}_{stream}") for what in ("rows", "files"))
    start_tables = {k: ("raw", f"stream_start_{k}_{stream}") for k in KINDS}
    if not warehouse.has_table(*start_tables["income"]):
        for kind in KINDS:
            warehouse.keep_version(*RAW_TABLES[kind], start_tables[kind][1])
    part = f"{batch:012d}"
    rows, known = parsed, files
    if warehouse.has_table(*rows_table):
        rows = warehouse.table(*rows_table).unionByName(parsed)
        known = warehouse.table(*files_table).unionByName(files).groupBy("source_file").agg(F.max("load_order").alias("load_order"))
    start = {k: warehouse.table(*start_tables[k]) for k in KINDS}
    conformed = conform_raw(rows)
    periods = touched_periods(warehouse, start, conformed.join(files.select("source_file").distinct(), "source_file", "left_semi"), files)
    result = load_files(start, conformed, known, load_time, periods=periods)
    result.report = result.report.join(files.select("source_file").distinct(), "source_file", "left_semi")
    kept = {rows_table: Change(parsed, (part,), F.lit(part)), files_table: Change(files, (part,), F.lit(part))}
    return publish_periods(warehouse, result, periods, kept, markers)


def reload_parsed_batches(
    parsed: DataFrame,
    initial: dict[str, DataFrame],
    load_time: Column,
    warehouse: Warehouse | None = None,
) -> LoadResult:
    """Merge every parsed batch (one per source_file, applied in ascending
    source_file order) into the raw tables with delete-then-upsert rules.

    With a warehouse, its own tables are changed and ``initial`` is not used."""
    conformed = conform_raw(parsed)
    files = parsed.select("source_file").distinct().withColumn("load_order", F.col("source_file"))
    if warehouse is not None:
        return load_into(warehouse, conformed, files, load_time)
    return commit_raw(None, load_files(initial, conformed, files, load_time))


def listed_files(listing: DataFrame) -> DataFrame:
    """Listing keys with their upload order (last_modified, key)."""
    return listing.select(
        F.col("key").alias("source_file"), F.struct("last_modified", "key").alias("load_order")
    )


# Listings up to this many keys are broadcast to select the words of listed
# files; a larger listing is joined by shuffle.
BROADCAST_KEYS = 500_000


def listed_layout(listing: DataFrame, words: DataFrame, profile: LayoutProfile = DEFAULT_PROFILE) -> StatementLayout:
    """Layout of the listed documents.

    The listing has about one row per document, far fewer than the words; when
    its checked size allows, it is broadcast so the words are filtered where
    they are read instead of being shuffled by document (one document can hold
    a large share of all words).
    """
    keys = listing.select(F.col("key").alias("source_file")).distinct().checkpoint(eager=True)
    side = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
    listed_words = words.join(side, "source_file", "left_semi")
    return StatementLayout(listed_words, profile)


def statement_rows(listing: DataFrame, words: DataFrame, profile: LayoutProfile = DEFAULT_PROFILE) -> DataFrame:
    """Extracted transaction rows of the listed documents."""
    return listed_layout(listing, words, profile).extract_transactions


def ingest_statement_archive(
    listing: DataFrame,
    words: DataFrame,
    initial: dict[str, DataFrame],
    load_time: Column,
    warehouse: Warehouse | None = None,
    profile: LayoutProfile = DEFAULT_PROFILE,
) -> LoadResult:
    """Load every listed statement as if one at a time in upload order.

    The extracted rows are checkpointed once and feed both tables. Files
    with bad rows are skipped (see the report's ``reason``); both raw tables
    are published together or not at all.
    """
    rows = statement_rows(listing, words, profile).checkpoint(eager=True)
    if warehouse is not None:
        return load_into(warehouse, conform_raw(rows), listed_files(listing), load_time)
    return commit_raw(None, load_files(initial, conform_raw(rows), listed_files(listing), load_time))


def ingest_documents(
    listing: DataFrame,
    documents: DataFrame,
    initial: dict[str, DataFrame],
    load_time: Column,
    warehouse: Warehouse | None = None,
    profile: LayoutProfile = DEFAULT_PROFILE,
    decode: Callable[[DataFrame], tuple[DataFrame, DataFrame]] = decode_word_dumps,
) -> tuple[LoadResult, DataFrame]:
    """Decode documents, rebuild their rows and load them in upload order.

    decode turns documents into words and undecodable documents; ``decode_pdf_documents`` reads PDF files.
    Returns the load result and the undecodable documents; those load nothing.
    """
    words, undecodable = decode(documents)
    undecodable = undecodable.checkpoint(eager=True)
    rows = statement_rows(listing, words, profile).checkpoint(eager=True)
    if warehouse is not None:
        return load_into(warehouse, conform_raw(rows), listed_files(listing), load_time, undecodable), undecodable
    return commit_raw(None, load_files(initial, conform_raw(rows), listed_files(listing), load_time, undecodable)), undecodable


def ingest_latest_statement(
    listing: DataFrame,
    words: DataFrame,
    warehouse: Warehouse,
    load_time: Column,
    profile: LayoutProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Load the newest statement into both raw tables.

    Fails on an empty listing and when an extracted date is NULL (naming the
    file, changing neither table). A NULL amount keeps that row's table
    unchanged. Returns table_name, source_file, rows_written for each table
    that loaded.
    """
    chosen = latest_object(listing)
    key = chosen.first()["key"]
    rows = statement_rows(chosen, words, profile).checkpoint(eager=True)
    conformed = conform_raw(rows)
    null_dates = conformed.filter(F.col("txn_date").isNull()).count()
    if null_dates:
        raise ValueError(f"statement {key!r} has {null_dates} rows without a valid date; nothing was loaded")
    files = chosen.select(F.col("key").alias("source_file"), F.struct("last_modified", "key").alias("load_order"))
    result = load_into(warehouse, conformed, files, load_time)
    loaded = result.report.filter(F.col("status") == "loaded")
    return loaded.select("table_name", "source_file", "rows_written")


# -- star schema and marts ---------------------------------------------------


@dataclass
class StarSchema:
    dims: star.Dimensions
    facts: dict[str, DataFrame]


def star_schema(raw_expense: DataFrame, raw_income: DataFrame) -> StarSchema:
    """Dimensions from both raw tables, then one fact per raw row."""
    dims = star.build_dimensions(raw_expense, raw_income)
    facts = {"expense": star.build_fact(raw_expense, dims), "income": star.build_fact(raw_income, dims)}
    return StarSchema(dims=dims, facts=facts)


def require_facts(written: dict[tuple[str, str], DataFrame]) -> None:
    """Refuse written facts with a missing date or amount."""
    for k in KINDS:
        require_contract(written[FACT_TABLES[k]].withColumn("row_seq", F.lit(0)), STORED_FACT, ["row_seq"], f"stage.fact_{k}")


def build_star_schema(warehouse: Warehouse) -> StarSchema:
    """Rebuild the three dimensions and both facts from the stored raw tables
    as a full refresh; a write with NULL fact dates or amounts, or NULL or
    repeated dimension ids, is rejected before anything is replaced."""
    raw = {k: warehouse.table(*RAW_TABLES[k]) for k in KINDS}
    schema = star_schema(raw["expense"], raw["income"])
    dims = {d: schema.dims.table(d) for d in star.DIMENSIONS}
    for d, df in dims.items():
        require_contract(df.withColumn("row_seq", F.lit(0)), DIMENSION_CONTRACTS[d], [f"{d}_id", "row_seq"],
                         f"stage.dim_{d}")
    tables = {("stage", f"dim_{d}"): df for d, df in dims.items()}
    tables.update({FACT_TABLES[k]: df for k, df in schema.facts.items()})

    locations = warehouse.publish(tables, check=require_facts)
    spark = warehouse.spark
    stored_dims = star.Dimensions(
        sizes=schema.dims.sizes,
        **{d: spark.read.parquet(locations[("stage", f"dim_{d}")]) for d in star.DIMENSIONS},
    )
    stored_facts = {k: spark.read.parquet(locations[FACT_TABLES[k]]) for k in KINDS}
    return StarSchema(dims=stored_dims, facts=stored_facts)


MART_VIEWS = {
    "expense_day": marts.expense_day_sql("stage.fact_expense"),
    "expense_month": marts.month_totals_sql("stage.fact_expense"),
    "income_month": marts.month_totals_sql("stage.fact_income"),
}


def build_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the daily expense, monthly expense and monthly income views."""
    for name, sql in MART_VIEWS.items():
        warehouse.publish_view("datamarts", name, sql)
    return {name: warehouse.read("datamarts", name) for name in MART_VIEWS}


def marts_union(views: dict[str, DataFrame]) -> DataFrame:
    """The three marts in one frame: mart, txn_year, txn_month, txn_date, amount."""
    day = views["expense_day"].select(
        F.lit("expense_day").alias("mart"), F.year("txn_date").cast("int").alias("txn_year"),
        F.month("txn_date").cast("int").alias("txn_month"), "txn_date", "amount",
    )
    periods = [
        views[m].select(F.lit(m).alias("mart"), "txn_year", "txn_month", F.lit(None).cast("date").alias("txn_date"),
                        "amount")
        for m in ("expense_month", "income_month")
    ]
    return day.unionByName(periods[0]).unionByName(periods[1])


def seed_warehouse(spark: SparkSession, root: str, raw_expense: DataFrame, raw_income: DataFrame, grain: str = YEARS) -> Warehouse:
    """A warehouse at ``root`` whose raw tables start as the given frames, stored by year or by month."""
    wh = Warehouse(spark, root, grain=grain).create()
    wh.publish({RAW_TABLES["expense"]: raw_expense, RAW_TABLES["income"]: raw_income})
    return wh


def raw_month_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per kind and calendar month: exact amount and row count."""
    parts = [
        tables[k].groupBy(F.year("txn_date").cast("int").alias("txn_year"),
                          F.month("txn_date").cast("int").alias("txn_month"))
        .agg(F.sum("amount").cast("decimal(22,2)").alias("amount"), F.count(F.lit(1)).alias("rows"))
        .select(F.lit(k).alias("kind"), "txn_year", "txn_month", "amount", "rows")
        for k in KINDS
    ]
    return parts[0].unionByName(parts[1])
