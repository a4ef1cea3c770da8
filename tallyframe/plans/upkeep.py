"""Loads that leave a record of every change, and tables kept current from it.

A recorded load stores the raw tables, the changes it made and its history in one
switch. The marts and the member registry then follow from the changes; neither
reads the facts or the parts of the raw tables that no load touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators import load, star
from tallyframe.plans import jobs
from tallyframe.schemas import KINDS, MONEY_SUM, RAW_COLUMNS
from tallyframe.sources.warehouse import Change, Warehouse

CHANGES = ("raw", "changes")
HISTORY = ("raw", "load_history")
MEMBERS = ("stage", "members")


@dataclass
class RecordedLoad:
    """The raw tables before the load, and the changes of every file (load_no, step, change and the row, by table_name)."""

    before: dict[str, DataFrame]
    changes: DataFrame
    history: DataFrame


def _totals(rows: DataFrame) -> tuple[int, object]:
    return tuple(rows.agg(F.count("*"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM)).first())


def _history(report: DataFrame, files: DataFrame, changes: DataFrame, before: dict[str, DataFrame]) -> DataFrame:
    """What each load did to each raw table, and the table's rows and total after it."""

    def rows(change: str) -> Column:
        return F.count_if(F.col("change") == change).alias(change)

    signed = F.when(F.col("change") == load.INSERTED, F.col("amount")).when(F.col("change") == load.DELETED, -F.col("amount"))
    done = changes.groupBy("table_name", "load_no").agg(rows(load.DELETED), rows(load.INSERTED), rows(load.TAKEN_OVER), F.sum(signed).alias("moved"))
    loads = report.select("source_file", "table_name", "status").join(files, "source_file").join(done, ["table_name", "load_no"], "left").na.fill(0)
    so_far = Window.partitionBy("table_name").orderBy("load_no")  # one row per load
    start = {k: _totals(before[k]) for k in KINDS}

    def first(i: int) -> Column:
        return F.when(F.col("table_name") == "expense", F.lit(start["expense"][i])).otherwise(F.lit(start["income"][i]))

    return loads.select(
        "source_file", "table_name", F.col("load_no").cast("long").alias("load_no"), "status", load.DELETED, load.INSERTED, load.TAKEN_OVER,
        (first(0) + F.sum(F.col(load.INSERTED) - F.col(load.DELETED)).over(so_far)).cast("long").alias("rows_after"),
        (first(1) + F.sum(F.coalesce("moved", F.lit(0))).over(so_far)).cast(MONEY_SUM).alias("amount_after"))


def recorded_load(warehouse: Warehouse, parsed: DataFrame, load_time: Column) -> RecordedLoad:
    """Load every parsed batch as :func:`jobs.reload_parsed_batches` does, and store what each one changed.

    Loads are numbered from 1 in ascending order of source_file; a refused one counts too. The
    changes of a run replace those of the run before.
    """
    before = {k: warehouse.table(*jobs.RAW_TABLES[k]) for k in KINDS}
    conformed = load.conform_raw(parsed)
    names = parsed.select("source_file", F.lit(0).alias("all")).distinct()
    files = star.number_in_order(names, "all", "source_file", "load_no").drop("all").checkpoint()
    ordered = files.withColumnRenamed("load_no", "load_order")
    periods = jobs.touched_periods(warehouse, before, conformed, files)
    result = jobs.load_files(before, conformed, ordered, load_time, periods=periods)
    result.report = result.report.checkpoint()
    changes = []
    for kind in KINDS:
        status = ordered.join(result.report.filter(F.col("table_name") == kind).select("source_file", "status"), "source_file")
        found = load.file_changes(jobs.in_periods(before[kind], periods[kind]), conformed, status, kind, load_time)
        changes.append(found.withColumnRenamed("load_order", "load_no").withColumn("table_name", F.lit(kind)).checkpoint())
    changes = changes[0].unionByName(changes[1])
    history = _history(result.report, files, changes, before)
    jobs.publish_periods(warehouse, result, periods, {CHANGES: changes, HISTORY: history})
    return RecordedLoad(before, warehouse.table(*CHANGES), warehouse.table(*HISTORY))


def raw_as_of(recorded: RecordedLoad, load_no: int) -> dict[str, DataFrame]:
    """Both raw tables as they stood right after a load; 0 gives them as they were before the first."""
    changes = recorded.changes.withColumnRenamed("load_no", "load_order")
    return {k: load.rows_after_load(recorded.before[k], changes.filter(F.col("table_name") == k), F.lit(load_no)) for k in KINDS}


def forget_before(warehouse: Warehouse, recorded: RecordedLoad, load_no: int) -> RecordedLoad:
    """Drop all states older than the one after the given load, and free their storage.

    That state becomes the first one; it, later ones and the current tables still read. Use the returned record from here on.
    """
    start = raw_as_of(recorded, load_no)
    tables = {k: ("raw", f"earliest_{k}") for k in KINDS}
    warehouse.publish({tables[k]: start[k] for k in KINDS} | {CHANGES: recorded.changes.filter(F.col("load_no") > load_no)})
    warehouse.remove_unused()
    return RecordedLoad({k: warehouse.table(*tables[k]) for k in KINDS}, warehouse.table(*CHANGES), warehouse.table(*HISTORY))


# -- marts ---------------------------------------------------------------------

#: Stored marts: the raw table behind each, and whether it has one row per day or per month.
STORED_MARTS = {"expense_day": ("expense", "day"), "expense_month": ("expense", "month"), "income_month": ("income", "month")}


def _mart_table(mart: str) -> tuple[str, str]:
    return "datamarts", f"{mart}_stored"


def _period(grain: str) -> Column:
    return F.col("txn_date") if grain == "day" else F.trunc("txn_date", "month")


def store_marts(warehouse: Warehouse) -> None:
    """Compute every mart from the raw tables: the exact total and the number of rows behind it, stored by year."""
    new = {}
    for mart, (kind, grain) in STORED_MARTS.items():
        totals = warehouse.table(*jobs.RAW_TABLES[kind]).groupBy(_period(grain).alias("period")).agg(
            F.sum("amount").cast(MONEY_SUM).alias("amount"), F.count("*").alias("rows"))
        new[_mart_table(mart)] = Change(totals, part=F.year("period").cast("string"))
    warehouse.publish(new)


def update_marts(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Bring the stored marts up to date from the changes of a load.

    Only years with changes are written again. Returns, for each mart and period with rows before or after the load,
    the total before and after, and the rows behind the new one. A period whose last row went leaves its mart.
    """
    new, moved = {}, []
    for mart, (kind, grain) in STORED_MARTS.items():
        sign = F.when(F.col("change") == load.INSERTED, 1).when(F.col("change") == load.DELETED, -1)
        rows = changes.filter((F.col("table_name") == kind) & (F.col("change") != load.TAKEN_OVER))
        delta = rows.groupBy(_period(grain).alias("period")).agg(F.sum(sign * F.col("amount")).alias("d_amount"), F.sum(sign).alias("d_rows"))
        old = warehouse.table(*_mart_table(mart)).withColumnRenamed("amount", "amount_before")
        both = old.join(delta, "period", "full_outer").select(
            F.lit(mart).alias("mart"), "period", "amount_before", F.year("period").cast("string").alias("year"), F.col("d_rows").isNotNull().alias("changed"),
            (F.coalesce("rows", F.lit(0)) + F.coalesce("d_rows", F.lit(0))).cast("long").alias("rows_after"),
            (F.coalesce("amount_before", F.lit(0)) + F.coalesce("d_amount", F.lit(0))).cast(MONEY_SUM).alias("amount")).checkpoint()
        years = tuple(r[0] for r in both.filter("changed").select("year").distinct().collect())
        kept = both.filter(F.col("year").isin(*years) & (F.col("rows_after") > 0)) if years else both.limit(0)
        new[_mart_table(mart)] = Change(kept.select("period", "amount", F.col("rows_after").alias("rows")), years, F.year("period").cast("string"))
        moved.append(both)
    warehouse.publish(new)
    moved = moved[0].unionByName(moved[1]).unionByName(moved[2]).filter("amount_before is not null or rows_after > 0")
    return moved.select(
        "mart", F.year("period").cast("int").alias("txn_year"), F.month("period").cast("int").alias("txn_month"),
        F.when(F.col("mart") == "expense_day", F.col("period")).alias("txn_date"), "amount_before",
        F.when(F.col("rows_after") > 0, F.col("amount")).alias("amount_after"), "rows_after")


# -- dimension members -----------------------------------------------------------


def update_star_schema(warehouse: Warehouse) -> DataFrame:
    """Bring dimensions and facts up to date with the raw tables without renumbering a member.

    The registry of members (column_name, id, name, active) is stored next to the dimensions. The
    first call numbers all members in name order; later ones give new names the next ids. A name that no longer qualifies
    keeps its row, so that ids stored elsewhere can be read, but no fact refers to it.
    """
    raw = {k: warehouse.table(*jobs.RAW_TABLES[k]) for k in KINDS}
    names = star.union_names(raw["expense"], raw["income"])
    known = warehouse.table(*MEMBERS) if warehouse.has_table(*MEMBERS) else None
    members = star.update_members(known, names).checkpoint()
    active = members.filter("active")
    sizes = {r["column_name"]: r["count"] for r in active.groupBy("column_name").count().collect()}

    def dimension(rows: DataFrame, d: str) -> DataFrame:
        return rows.filter(F.col("column_name") == d).select(F.col("id").alias(f"{d}_id"), F.col("name").alias(d))

    dims = star.Dimensions(sizes={d: sizes.get(d, 0) for d in star.DIMENSIONS}, **{d: dimension(active, d) for d in star.DIMENSIONS})
    tables = {("stage", f"dim_{d}"): dimension(members, d) for d in star.DIMENSIONS}
    tables |= {jobs.FACT_TABLES[k]: star.build_fact(raw[k], dims) for k in KINDS}
    warehouse.publish({MEMBERS: members, **tables}, check=jobs.require_facts)
    return warehouse.table(*MEMBERS)


def as_stored(tables: dict[str, DataFrame]) -> DataFrame:
    """Both raw tables in one frame with their table_name."""
    parts = [tables[k].select(F.lit(k).alias("table_name"), *RAW_COLUMNS) for k in KINDS]
    return parts[0].unionByName(parts[1])
