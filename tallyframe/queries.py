"""Named queries over a folder of tables, one function per query.

Each function takes a SparkSession and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame. Queries that write (loads,
refreshes, views, streams) create a fresh warehouse under the session's shared
checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import text
from tallyframe.operators import aliases, load, marts, patterns, quality, star, suggest
from tallyframe.operators.layout import StatementLayout
from tallyframe.plans import jobs, transfers, upkeep
from tallyframe.schemas import KINDS, RAW_COLUMNS, RAW_KEY
from tallyframe.sources.objects import decode_word_dumps, latest_object
from tallyframe.sources.warehouse import Warehouse, scratch_folder

# Load time stamped on keys inserted by the load queries.
LOAD_TIME = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {k: table(spark, folder, f"raw_{k}").select(*RAW_COLUMNS) for k in KINDS}


def _layout(spark: SparkSession, folder: str) -> StatementLayout:
    return StatementLayout(table(spark, folder, "statement_words"))


def _load_time():
    return jobs.load_time_literal(LOAD_TIME)


def _fresh_warehouse(spark: SparkSession, folder: str, seed_raw: bool = True) -> Warehouse:
    root = scratch_folder(spark, "warehouse")
    if seed_raw:
        raw = _raw(spark, folder)
        return jobs.seed_warehouse(spark, root, raw["expense"], raw["income"])
    return Warehouse(spark, root).create()


# -- scalar functions over words ---------------------------------------------


def _word_ids(spark, folder):
    return table(spark, folder, "statement_words").select("source_file", "page", "word_seq", "text")


def normalize_tokens(spark, folder):
    w = _word_ids(spark, folder)
    return w.select("source_file", "page", "word_seq", text.normalize_tokens("text").alias("token"))


def clean_text(spark, folder):
    w = _word_ids(spark, folder)
    return w.select("source_file", "page", "word_seq", text.clean_text("text").alias("cleaned"))


def parse_amounts(spark, folder):
    w = _word_ids(spark, folder)
    return w.select("source_file", "page", "word_seq", text.parse_amounts("text").alias("amount"))


def parse_dates(spark, folder):
    w = _word_ids(spark, folder)
    return w.select(
        "source_file", "page", "word_seq", text.is_date("text").alias("is_date"),
        text.parse_dates("text").alias("txn_date"),
    )


def primary_category(spark, folder):
    raw = _raw(spark, folder)
    parts = [
        raw[k].select(F.lit(k).alias("table_name"), *RAW_KEY,
                      text.primary_category("category").alias("primary_category"))
        for k in KINDS
    ]
    return parts[0].unionByName(parts[1])


# -- layout ------------------------------------------------------------------


def word_lines(spark, folder):
    return _layout(spark, folder).word_lines


def header_lines(spark, folder):
    return _layout(spark, folder).header_lines


def section_titles(spark, folder):
    return _layout(spark, folder).section_titles


def totals_markers(spark, folder):
    return _layout(spark, folder).totals_markers


def section_carry_forward(spark, folder):
    return _layout(spark, folder).section_carry_forward


def block_bounds(spark, folder):
    return _layout(spark, folder).block_bounds


def block_body(spark, folder):
    return _layout(spark, folder).block_body


def column_intervals(spark, folder):
    return _layout(spark, folder).column_intervals


def assign_columns(spark, folder):
    return _layout(spark, folder).assign_columns


def row_anchors(spark, folder):
    return _layout(spark, folder).row_anchors


def nearest_anchor(spark, folder):
    return _layout(spark, folder).nearest_anchor


def cell_text(spark, folder):
    return _layout(spark, folder).cell_text


def cell_line_path(spark, folder):
    return _layout(spark, folder).cell_line_path


def cell_phrases(spark, folder):
    return _layout(spark, folder).cell_phrases


def extract_transactions(spark, folder):
    return _layout(spark, folder).extract_transactions


def unextracted_date_words(spark, folder):
    return _layout(spark, folder).unextracted_date_words


def statement_page_coverage(spark, folder):
    return _layout(spark, folder).page_coverage


def document_words(spark, folder):
    """Words of all documents; those that cannot be decoded are listed in a warehouse table."""
    words, undecodable = decode_word_dumps(table(spark, folder, "statement_blobs"))
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse")).create()
    warehouse.publish({("raw", "undecodable_documents"): undecodable})
    return words


# -- parsed batches and loading ----------------------------------------------


def _parsed(spark, folder):
    return table(spark, folder, "parsed_rows")


def route_by_kind(spark, folder):
    return load.route_by_kind(_parsed(spark, folder), "expense")


def conform_raw(spark, folder):
    return load.conform_raw(_parsed(spark, folder))


def dedup_keep_last(spark, folder):
    return load.dedup_keep_last(load.conform_raw(_parsed(spark, folder)))


def check_not_null(spark, folder):
    parsed = _parsed(spark, folder)
    cells = F.array(
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("date", "amount")]
    )
    return parsed.select("source_file", "row_seq", F.explode(F.filter(cells, lambda c: c.isNotNull())).alias(
        "column_name"))


def check_unique_combination(spark, folder):
    cols = ["source_file", "kind", "date", "category", "envelope", "amount"]
    return quality.check_unique_combination(_parsed(spark, folder), cols)


def check_between(spark, folder):
    bad = quality.check_between(_parsed(spark, folder), "amount", minimum=0, strictly=True)
    return bad.select("source_file", "row_seq", "amount")


def check_table_contract(spark, folder):
    return quality.check_table_contract(_parsed(spark, folder))


def replace_source_file(spark, folder):
    raw = _raw(spark, folder)["expense"]
    files = _parsed(spark, folder).select("source_file").distinct()
    return load.replace_source_file(raw, files)


def upsert_by_key(spark, folder):
    raw = _raw(spark, folder)["expense"]
    batch = load.conform_raw(_parsed(spark, folder)).filter(
        (F.col("kind") == "expense") & F.col("txn_date").isNotNull() & F.col("amount").isNotNull()
    )
    batch = load.dedup_keep_last(batch.withColumn("_order", F.struct("source_file", "row_seq")), within=[],
                                 order="_order")
    return load.upsert_by_key(load.distinct_raw_keys(raw), batch, _load_time())


def reload_parsed_batches(spark, folder):
    wh = _fresh_warehouse(spark, folder)
    initial = {k: wh.table(*jobs.RAW_TABLES[k]) for k in KINDS}
    return jobs.reload_parsed_batches(_parsed(spark, folder), initial, _load_time(), wh).union()


def load_raw(spark, folder):
    wh = _fresh_warehouse(spark, folder)
    initial = {k: wh.table(*jobs.RAW_TABLES[k]) for k in KINDS}
    result = jobs.reload_parsed_batches(_parsed(spark, folder), initial, _load_time(), wh)
    return result.report.select("source_file", "table_name", "status", "rows_written")


# -- star schema, marts and checks -------------------------------------------


def eligible_names(spark, folder):
    raw = _raw(spark, folder)
    return star.eligible_names(raw["expense"], raw["income"])


def recurring_names(spark, folder):
    raw = _raw(spark, folder)
    return star.recurring_names(raw["expense"], raw["income"])


def union_names(spark, folder):
    raw = _raw(spark, folder)
    return star.union_names(raw["expense"], raw["income"])


def surrogate_keys(spark, folder):
    raw = _raw(spark, folder)
    return star.surrogate_keys(raw["expense"], raw["income"])


def _star(spark, folder) -> jobs.StarSchema:
    raw = _raw(spark, folder)
    return jobs.star_schema(raw["expense"], raw["income"])


def dim_payee(spark, folder):
    return _star(spark, folder).dims.payee


def dim_category(spark, folder):
    return _star(spark, folder).dims.category


def dim_envelope(spark, folder):
    return _star(spark, folder).dims.envelope


def fact_expense(spark, folder):
    return _star(spark, folder).facts["expense"]


def fact_income(spark, folder):
    return _star(spark, folder).facts["income"]


def expense_day(spark, folder):
    return marts.expense_day(_raw(spark, folder)["expense"])


def expense_month(spark, folder):
    return marts.month_totals(_raw(spark, folder)["expense"])


def income_month(spark, folder):
    return marts.month_totals(_raw(spark, folder)["income"])


def category_month_spend(spark, folder):
    s = _star(spark, folder)
    return marts.spend_by_member(s.facts["expense"], s.dims.category, "category")


def payee_month_spend(spark, folder):
    s = _star(spark, folder)
    return marts.spend_by_member(s.facts["expense"], s.dims.payee, "payee")


def envelope_month_flow(spark, folder):
    s = _star(spark, folder)
    return marts.envelope_month_flow(s.facts["expense"], s.facts["income"], s.dims.envelope)


def net_month(spark, folder):
    raw = _raw(spark, folder)
    return marts.net_month(marts.month_totals(raw["expense"]), marts.month_totals(raw["income"]))


def check_unique(spark, folder):
    return quality.check_unique(_raw(spark, folder)["expense"], "description")


def check_expression(spark, folder):
    bad = quality.check_expression(_raw(spark, folder)["expense"], "amount > 0")
    return bad.select(*RAW_KEY)


def check_relationships(spark, folder):
    words = table(spark, folder, "statement_words")
    objects = table(spark, folder, "statement_objects")
    return quality.orphan_references(words, "source_file", objects, "key")


def _built(spark, folder) -> tuple[Warehouse, jobs.StarSchema, dict[str, DataFrame]]:
    wh = _fresh_warehouse(spark, folder)
    schema = jobs.build_star_schema(wh)
    views = jobs.build_marts(wh)
    return wh, schema, views


def quality_report(spark, folder):
    _, schema, views = _built(spark, folder)
    tables = {f"dim_{d}": schema.dims.table(d) for d in star.DIMENSIONS}
    tables.update({f"fact_{k}": schema.facts[k] for k in KINDS})
    tables.update(views)
    return quality.quality_report(tables)


def reconcile_totals(spark, folder):
    wh, schema, views = _built(spark, folder)
    raw = {k: wh.table(*jobs.RAW_TABLES[k]) for k in KINDS}
    money = "decimal(22,2)"

    def measure(df, check, kind, what):
        value = F.count(F.lit(1)) if what == "rows" else F.coalesce(F.sum("amount"), F.lit(0))
        return df.agg(value.cast(money).alias("value")).select(
            F.lit(check).alias("check"), F.lit(kind).alias("kind"), "value"
        )

    left, right = [], []
    for k in KINDS:
        left.append(measure(raw[k], "rows_raw_vs_fact", k, "rows"))
        right.append(measure(schema.facts[k], "rows_raw_vs_fact", k, "rows"))
        left.append(measure(raw[k], "amount_raw_vs_fact", k, "amount"))
        right.append(measure(schema.facts[k], "amount_raw_vs_fact", k, "amount"))
        left.append(measure(raw[k], "amount_raw_vs_month", k, "amount"))
        right.append(measure(views[f"{k}_month"], "amount_raw_vs_month", k, "amount"))
    left.append(measure(raw["expense"], "amount_raw_vs_day", "expense", "amount"))
    right.append(measure(views["expense_day"], "amount_raw_vs_day", "expense", "amount"))
    lhs = reduce(DataFrame.unionByName, left).withColumnRenamed("value", "left_value")
    rhs = reduce(DataFrame.unionByName, right).withColumnRenamed("value", "right_value")
    out = lhs.join(rhs, ["check", "kind"], "full_outer")
    return out.select(
        "check", "kind", "left_value", "right_value",
        F.coalesce(F.col("left_value") == F.col("right_value"), F.lit(False)).alias("passed"),
    )


def approx_distinct_payees_month(spark, folder):
    return marts.approx_distinct_payees_month(_raw(spark, folder)["expense"])


def approx_spend_quantiles(spark, folder):
    return marts.approx_spend_quantiles(_raw(spark, folder)["expense"])


def category_suggestion(spark, folder):
    return suggest.category_suggestion(_raw(spark, folder)["expense"])


# -- warehouse jobs ------------------------------------------------------------


def build_star_schema(spark, folder):
    wh = _fresh_warehouse(spark, folder)
    schema = jobs.build_star_schema(wh)
    parts = [schema.facts[k].select(F.lit(k).alias("fact"), "*") for k in KINDS]
    return parts[0].unionByName(parts[1])


def build_marts(spark, folder):
    _, _, views = _built(spark, folder)
    return jobs.marts_union(views)


def full_refresh(spark, folder):
    wh = _fresh_warehouse(spark, folder)
    raw = wh.table("raw", "expense")
    # Rows already in the table before the refresh: the raw rows with no ids.
    wh.full_refresh("stage", "fact_expense", raw.select("txn_date", F.lit(None).cast("int").alias("payee_id"),
                                                       F.lit(None).cast("int").alias("category_id"),
                                                       F.lit(None).cast("int").alias("envelope_id"), "amount"))
    schema = jobs.star_schema(raw, wh.table("raw", "income"))
    fact = schema.facts["expense"].checkpoint(eager=True)
    wh.full_refresh("stage", "fact_expense", fact)
    wh.full_refresh("stage", "fact_expense", fact)
    return wh.table("stage", "fact_expense")


def publish_view(spark, folder):
    wh = _fresh_warehouse(spark, folder)
    jobs.build_star_schema(wh)
    wh.publish_view("datamarts", "expense_month", jobs.MART_VIEWS["expense_month"])
    return wh.read("datamarts", "expense_month")


def warehouse_reattach(spark, folder):
    root = scratch_folder(spark, "warehouse")
    raw = _raw(spark, folder)
    jobs.seed_warehouse(spark, root, raw["expense"], raw["income"])
    # A session of its own knows only the folder.
    wh = Warehouse(spark.newSession(), root).create()
    parts = [
        spark.table(wh.full_name("raw", name)).agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast("decimal(22,2)").alias("amount_total")
        ).select(F.lit(f"raw.{name}").alias("table_name"), "row_count", "amount_total")
        for name in ("expense", "income")
    ]
    return parts[0].unionByName(parts[1])


# -- statements ------------------------------------------------------------------


def _objects(spark, folder):
    return table(spark, folder, "statement_objects")


def latest_object_query(spark, folder):
    return latest_object(_objects(spark, folder))


def _listed_rows(spark, folder):
    return jobs.statement_rows(_objects(spark, folder), table(spark, folder, "statement_words"))


def rejected_statements(spark, folder):
    rows = jobs.listed_layout(_objects(spark, folder), table(spark, folder, "statement_words")).dates_and_amounts
    bad = rows.filter(F.col("date").isNull() | F.col("amount").isNull())
    return bad.groupBy("source_file").agg(
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.min("row_seq").alias("first_bad_row_seq"),
    )


def collapsed_key_rows(spark, folder):
    rows = load.conform_raw(_listed_rows(spark, folder))
    keys = ["source_file", "kind", *RAW_KEY]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("row_seq").alias("kept_row_seq"),
        F.count_distinct("payee").alias("distinct_payees"),
    ).filter(F.col("rows") > 1)


def ingest_latest_statement(spark, folder):
    wh = _fresh_warehouse(spark, folder)
    return jobs.ingest_latest_statement(
        _objects(spark, folder), table(spark, folder, "statement_words"), wh, _load_time()
    )


def ingest_statement_archive(spark, folder):
    wh = _fresh_warehouse(spark, folder)
    initial = {k: wh.table(*jobs.RAW_TABLES[k]) for k in KINDS}
    result = jobs.ingest_statement_archive(
        _objects(spark, folder), table(spark, folder, "statement_words"), initial, _load_time(), wh
    )
    return result.union()


def ingest_transfers(spark, folder):
    """Transfers between envelopes that all listed statements print."""
    wh = Warehouse(spark, scratch_folder(spark, "warehouse")).create()
    return transfers.ingest_transfers(_objects(spark, folder), table(spark, folder, "statement_words"), wh)


def envelope_balances(spark, folder):
    """Money in each envelope at every month's end, after loading all statements and their transfers."""
    wh = _fresh_warehouse(spark, folder)
    listing, words = _objects(spark, folder), table(spark, folder, "statement_words")
    loaded = jobs.ingest_statement_archive(listing, words, {}, _load_time(), wh).tables
    return marts.envelope_balances(loaded["expense"], loaded["income"], transfers.ingest_transfers(listing, words, wh))


def refused_documents(spark, folder):
    """The stored report of documents that a load of all of them refused, damaged ones included."""
    wh = _fresh_warehouse(spark, folder)
    documents = table(spark, folder, "statement_blobs").select("source_file", "content")
    listing = _objects(spark, folder).join(documents.select(F.col("source_file").alias("key")), "key", "left_semi")
    jobs.ingest_documents(listing, documents, {}, _load_time(), wh)
    return wh.table(*jobs.REFUSED_FILES).select("source_file", "table_name", "reason", "bad_rows", "first_bad_row_seq")


def statements_to_month_spend(spark, folder):
    wh = _fresh_warehouse(spark, folder)
    initial = {k: wh.table(*jobs.RAW_TABLES[k]) for k in KINDS}
    result = jobs.ingest_statement_archive(
        _objects(spark, folder), table(spark, folder, "statement_words"), initial, _load_time(), wh
    )
    jobs.build_star_schema(wh)
    jobs.build_marts(wh)
    return jobs.raw_month_totals(result.tables)


# -- streams ---------------------------------------------------------------------


# -- payees ----------------------------------------------------------------------


def payee_alias_groups(spark, folder):
    parts = [table(spark, folder, name).select("payee") for name in ("raw_expense", "raw_income", "manual_entries")]
    return aliases.payee_alias_groups(parts[0].unionAll(parts[1]).unionAll(parts[2]))


# -- changes and history -----------------------------------------------------------


def _recorded(spark, folder) -> tuple[Warehouse, upkeep.RecordedLoad]:
    wh = _fresh_warehouse(spark, folder)
    return wh, upkeep.recorded_load(wh, _parsed(spark, folder), _load_time())


def load_history(spark, folder):
    """Rows that each batch deleted, added and took over, and the totals after it."""
    return _recorded(spark, folder)[1].history


def raw_tables_as_of(spark, folder):
    """Both raw tables as they stood when half of the batches were loaded; older states are dropped."""
    wh, recorded = _recorded(spark, folder)
    n_loads = recorded.history.agg(F.max("load_no")).first()[0] or 0
    chosen = (n_loads + 1) // 2
    return upkeep.as_stored(upkeep.raw_as_of(upkeep.forget_before(wh, recorded, chosen), chosen))


def marts_update(spark, folder):
    """How the loads of all batches moved every daily and monthly total."""
    wh = _fresh_warehouse(spark, folder)
    upkeep.store_marts(wh)
    recorded = upkeep.recorded_load(wh, _parsed(spark, folder), _load_time())
    return upkeep.update_marts(wh, recorded.changes)


def star_schema_update(spark, folder):
    """Members of all dimensions after loading the batches, with the ids that they had before."""
    wh = _fresh_warehouse(spark, folder)
    upkeep.update_star_schema(wh)
    jobs.reload_parsed_batches(_parsed(spark, folder), {}, _load_time(), wh)
    return upkeep.update_star_schema(wh)


# -- patterns ----------------------------------------------------------------------


def recurring_payments(spark, folder):
    return patterns.recurring_payments(_raw(spark, folder)["expense"])


def unusual_expenses(spark, folder):
    return patterns.unusual_expenses(_raw(spark, folder)["expense"])


def double_counted_transactions(spark, folder):
    raw = _raw(spark, folder)
    parts = [patterns.double_counted(raw[k]).select(F.lit(k).alias("table_name"), "*") for k in KINDS]
    return parts[0].unionByName(parts[1])


def category_month_forecast(spark, folder):
    return patterns.category_month_forecast(_raw(spark, folder)["expense"])


def printed_totals_check(spark, folder):
    return _layout(spark, folder).printed_totals_check
