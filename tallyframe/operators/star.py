"""Star schema over the raw tables: payee, category and envelope dimensions and
the expense and income facts.

A name becomes a dimension member when, in one raw table alone, its trimmed
form is held by more than one eligible row. The eligibility filters look at
the untrimmed value: no NULL, no comma, and for categories a leading capital
letter A-Z or А-Я. Members are numbered 1..n in binary name order, so ids shift
when a name is added and facts are always rebuilt with the dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import primary_category

DIMENSIONS = ("payee", "category", "envelope")
# Leading capital letter, Latin or Cyrillic А-Я (U+0410..U+042F); Ё is outside.
CAPITAL_PATTERN = "^[A-ZА-Я]"
# Dimensions up to this many members are broadcast to the fact join; larger
# ones are joined by shuffle, where adaptive execution splits skewed payees.
BROADCAST_MEMBERS = 200_000
# Up to this many names per column are numbered in one window per column;
# beyond it the names are range-partitioned and numbered with offsets.
SINGLE_TASK_NAMES = 1_000_000


def eligible(column: str) -> Column:
    """Filter of the values of ``column`` that may become members."""
    c = F.col("value")
    cond = c.isNotNull() & ~c.contains(",")
    if column == "category":
        cond = cond & c.rlike(CAPITAL_PATTERN)
    return cond


def _name_values(raw: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, value) for every raw row and dimension column."""
    cols = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DIMENSIONS])
    return raw.select(F.lit(table_name).alias("table_name"), F.inline(cols))


def _eligible_values(raw_expense: DataFrame, raw_income: DataFrame) -> DataFrame:
    values = _name_values(raw_expense, "expense").unionByName(_name_values(raw_income, "income"))
    cond = F.lit(False)
    for c in DIMENSIONS:
        cond = cond | ((F.col("column_name") == F.lit(c)) & eligible(c))
    return values.filter(cond)


def eligible_names(raw_expense: DataFrame, raw_income: DataFrame) -> DataFrame:
    """Eligible untrimmed values per table and column, with their row counts."""
    return (
        _eligible_values(raw_expense, raw_income)
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def ascii_trim(c: Column) -> Column:
    """Remove leading and trailing ASCII spaces only, as SQL ``trim`` does."""
    return F.regexp_replace(c, "^ +| +$", "")


def recurring_names(raw_expense: DataFrame, raw_income: DataFrame) -> DataFrame:
    """Trimmed eligible names held by more than one row of one table.

    The count runs per table before the union: a name seen once in each table
    is not recurring.
    """
    return (
        _eligible_values(raw_expense, raw_income)
        .groupBy("table_name", "column_name", ascii_trim(F.col("value")).alias("name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def union_names(raw_expense: DataFrame, raw_income: DataFrame) -> DataFrame:
    """Distinct recurring names per column over both tables."""
    return recurring_names(raw_expense, raw_income).select("column_name", "name").distinct()


def number_in_order(
    names: DataFrame,
    group: str,
    order: str,
    out: str = "id",
    collation: str | None = None,
    single_task_limit: int = SINGLE_TASK_NAMES,
) -> DataFrame:
    """Number rows 1..n within ``group`` by ascending ``order`` (unique per group).

    The names are checkpointed first, which fixes them for the size check and
    the numbering. Small groups are numbered in one window per group. Large
    inputs are range-partitioned on (group, order) into balanced partitions,
    numbered within each partition and shifted by the sizes of the earlier
    partitions of the same group, so no task holds the whole dimension.
    """
    if collation is not None:
        names = names.withColumn("_order_key", F.collate(F.col(order), collation))
        order_col = "_order_key"
    else:
        order_col = order
    names = names.checkpoint(eager=True)
    largest = names.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    if largest <= single_task_limit:
        w = Window.partitionBy(group).orderBy(order_col)
        return names.withColumn(out, F.row_number().over(w).cast("int")).drop("_order_key")
    parts = max(2, largest // max(single_task_limit, 1) * 4)
    ranged = names.repartitionByRange(parts, group, order_col).withColumn("_part", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_part").orderBy(order_col)
    # offsets has one row per (group, partition): bounded by the partition count.
    return (
        ranged.withColumn("_rn", F.row_number().over(within))
        .join(F.broadcast(offsets), [group, "_part"])
        .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("int"))
        .drop("_part", "_rn", "_offset", "_order_key")
    )


def surrogate_keys(raw_expense: DataFrame, raw_income: DataFrame, collation: str | None = None) -> DataFrame:
    """Member names of every column numbered 1..n in name order: binary code
    point order by default, or the order of a Spark collation such as
    ``UNICODE`` or ``ru``."""
    numbered = number_in_order(union_names(raw_expense, raw_income), "column_name", "name", collation=collation)
    return numbered.select("column_name", "id", "name")


def update_members(known: DataFrame | None, names: DataFrame) -> DataFrame:
    """Registry of members (column_name, id, name, active) after the member names have become ``names``.

    Known names keep their ids; new ones take the next ids of their column in
    ascending binary order. ``known`` is None for the first registry.
    """
    if known is None:
        return number_in_order(names, "column_name", "name").select("column_name", "id", "name", F.lit(True).alias("active"))
    key = ["column_name", "name"]
    new = number_in_order(names.join(known, key, "left_anti"), "column_name", "name", "place")
    last = known.groupBy("column_name").agg(F.max("id").alias("last_id"))
    added = new.join(last, "column_name", "left").select(
        "column_name", (F.coalesce("last_id", F.lit(0)) + F.col("place")).cast("int").alias("id"), "name", F.lit(True).alias("active"))
    present = names.select(*key, F.lit(True).alias("_present"))
    kept = known.select("column_name", "id", "name").join(present, key, "left")
    return kept.select("column_name", "id", "name", F.coalesce("_present", F.lit(False)).alias("active")).unionByName(added)


@dataclass
class Dimensions:
    payee: DataFrame
    category: DataFrame
    envelope: DataFrame
    sizes: dict

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def build_dimensions(raw_expense: DataFrame, raw_income: DataFrame, collation: str | None = None) -> Dimensions:
    """The three dimensions, numbered once and shared by every fact."""
    keys = surrogate_keys(raw_expense, raw_income, collation).checkpoint(eager=True)
    sizes = {r["column_name"]: r["count"] for r in keys.groupBy("column_name").count().collect()}
    dims = {
        c: keys.filter(F.col("column_name") == F.lit(c)).select(
            F.col("id").alias(f"{c}_id"), F.col("name").alias(c)
        )
        for c in DIMENSIONS
    }
    return Dimensions(sizes={c: sizes.get(c, 0) for c in DIMENSIONS}, **dims)


def _lookup(dim: DataFrame, members: int) -> DataFrame:
    return F.broadcast(dim) if members <= BROADCAST_MEMBERS else dim


def build_fact(raw: DataFrame, dims: Dimensions) -> DataFrame:
    """One fact per raw row: names replaced by ids through exact, untrimmed
    lookups (the category by its first item); no member gives a NULL id."""
    facts = raw.select(
        "txn_date",
        "payee",
        primary_category(F.col("category")).alias("_category"),
        "envelope",
        "amount",
    )
    facts = facts.join(_lookup(dims.payee, dims.sizes["payee"]), "payee", "left")
    cat = dims.category.withColumnRenamed("category", "_category")
    facts = facts.join(_lookup(cat, dims.sizes["category"]), "_category", "left")
    facts = facts.join(_lookup(dims.envelope, dims.sizes["envelope"]), "envelope", "left")
    return facts.select("txn_date", "payee_id", "category_id", "envelope_id", "amount")
