"""Loading parsed transaction batches into the raw tables.

A raw table holds one row per key (txn_date, category, envelope, amount). A
file is loaded into a table by deleting every row the file owns, keeping the
last batch row per key, and upserting: an existing key takes the batch's
payee, description and source_file (NULLs included) and keeps its loaded_at; a
new key is stamped with the load time.

:func:`apply_file_loads` gives the result of loading many files one after the
other in closed form, with joins and aggregates only, so the work spreads over
the cluster instead of looping over files on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.schemas import KINDS, RAW_COLUMNS, RAW_KEY

TARGET_TABLES = {"expense": "raw.expense", "income": "raw.income"}

CONFORMED_COLUMNS = [
    "source_file",
    "row_seq",
    "kind",
    "txn_date",
    "payee",
    "category",
    "description",
    "envelope",
    "amount",
]


def _check_kind(kind: str) -> str:
    if kind not in TARGET_TABLES:
        raise ValueError(f"unknown transaction kind {kind!r}; expected one of {sorted(TARGET_TABLES)}")
    return TARGET_TABLES[kind]


def route_by_kind(parsed: DataFrame, kind: str) -> DataFrame:
    """Rows of one kind, unchanged, with the name of their target raw table.

    An unknown kind raises; a frame without a ``kind`` column routes nothing.
    """
    target = _check_kind(kind)
    if "kind" not in parsed.columns:
        return parsed.limit(0).withColumn("target_table", F.lit(target))
    return parsed.filter(F.col("kind") == F.lit(kind)).withColumn("target_table", F.lit(target))


def conform_raw(parsed: DataFrame) -> DataFrame:
    """Parsed rows in the raw layout: ``date`` becomes ``txn_date`` and NULL
    category and envelope become '' (they are part of the key)."""
    return parsed.select(
        "source_file",
        "row_seq",
        "kind",
        F.col("date").alias("txn_date"),
        "payee",
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
        "description",
        F.coalesce(F.col("envelope"), F.lit("")).alias("envelope"),
        "amount",
    )


def dedup_keep_last(conformed: DataFrame, within: list[str] | None = None, order: str = "row_seq") -> DataFrame:
    """Keep the last row (greatest ``order``) per raw key within each group.

    Written as a grouped ``max_by`` so that partial aggregation combines a hot
    key on the map side instead of sending all of its rows to one task. NULL
    key values group together.
    """
    within = ["source_file", "kind"] if within is None else within
    keys = within + RAW_KEY
    others = [c for c in conformed.columns if c not in keys]
    last = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_last")
    return conformed.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others]).select(
        *conformed.columns
    )


def replace_source_file(target: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``target`` not owned by any of ``files`` (column ``source_file``).

    The file list is taken as given, not from the batch, so a file that brings
    no rows still loses its old ones.
    """
    owners = files.select("source_file").distinct()
    return target.join(owners, "source_file", "left_anti").select(*target.columns)


def upsert_by_key(target: DataFrame, batch: DataFrame, load_time: Column) -> DataFrame:
    """Merge a batch with unique keys into a raw table.

    Keys only in the target stay; keys in both take the batch's payee,
    description and source_file and keep the target's loaded_at; batch-only
    keys are stamped with ``load_time``.
    """
    t = target.select(*RAW_KEY, F.struct("payee", "description", "source_file", "loaded_at").alias("_t"))
    b = batch.select(*RAW_KEY, F.struct("payee", "description", "source_file").alias("_b"))
    merged = t.join(b, RAW_KEY, "full_outer")
    in_batch = F.col("_b").isNotNull()
    return merged.select(
        *RAW_KEY,
        F.when(in_batch, F.col("_b.payee")).otherwise(F.col("_t.payee")).alias("payee"),
        F.when(in_batch, F.col("_b.description")).otherwise(F.col("_t.description")).alias("description"),
        F.when(in_batch, F.col("_b.source_file")).otherwise(F.col("_t.source_file")).alias("source_file"),
        F.coalesce(F.col("_t.loaded_at"), load_time).alias("loaded_at"),
    ).select(*RAW_COLUMNS)


def distinct_raw_keys(raw: DataFrame) -> DataFrame:
    """One row per raw key. Stored rows with one key are copies, so any one stands."""
    return raw.dropDuplicates(RAW_KEY)


def batch_status(rows: DataFrame, files: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Whether each file may be loaded into each raw table.

    ``rows`` are conformed rows; ``files`` lists every file of the run. A NULL date rejects the file
    for both tables; a NULL amount rejects it for the table of that row's kind.
    Returns source_file, table_name, status ('loaded' or 'rejected'), reason, and how many
    rows are to blame (bad_rows) with the first of them (first_bad_row_seq).
    """
    bad_date = F.col("txn_date").isNull()
    bad_amount = {k: (F.col("kind") == F.lit(k)) & F.col("amount").isNull() for k in kinds}

    def blame(bad: Column) -> Column:
        return F.struct(F.count_if(bad).alias("rows"), F.min(F.when(bad, F.col("row_seq"))).alias("first"))

    per_file = rows.groupBy("source_file").agg(blame(bad_date).alias("dates"), *[blame(bad_amount[k]).alias(k) for k in kinds])
    f = files.select("source_file").distinct().join(per_file, "source_file", "left")
    f = f.select("source_file", "dates", F.inline(F.array(*[F.struct(F.lit(k).alias("table_name"), F.col(k).alias("amounts")) for k in kinds])))
    reason = F.when(F.col("dates.rows") > 0, F.lit("null_date")).when(F.col("amounts.rows") > 0, F.lit("null_amount"))
    blamed = F.when(reason == "null_date", F.col("dates")).when(reason == "null_amount", F.col("amounts"))
    return f.select(
        "source_file",
        "table_name",
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.coalesce(blamed["rows"], F.lit(0)).alias("bad_rows"),
        blamed["first"].alias("first_bad_row_seq"),
    )


def apply_file_loads(
    initial: DataFrame,
    conformed: DataFrame,
    files: DataFrame,
    table: str,
    load_time: Column,
) -> DataFrame:
    """Contents of one raw table after loading ``files`` one at a time in order.

    ``initial`` is the table before the run; ``conformed`` holds the conformed
    rows of every file (all kinds); ``files`` has source_file, an orderable
    ``load_order`` and ``status`` for this table ('loaded' or 'rejected').
    Rejected files neither delete nor write.

    Each file is applied once, so a key's final row is decided by the last
    file that writes it. The row keeps its old loaded_at only when it was
    present without a gap: it existed before the run and its owner file was
    not applied before (or as) the first file that writes it. A key that no
    file writes survives when its owner file is not applied.
    """
    applied = files.filter(F.col("status") == "loaded").select("source_file", "load_order")
    batch = dedup_keep_last(conformed.filter(F.col("kind") == F.lit(table)))
    batch = batch.join(applied, "source_file")
    written = batch.groupBy(*RAW_KEY).agg(
        F.max_by(F.struct("payee", "description", "source_file"), F.col("load_order")).alias("_w"),
        F.min("load_order").alias("_first_order"),
    )
    owners = applied.select(F.col("source_file").alias("_owner"), F.col("load_order").alias("_owner_order"))
    before = distinct_raw_keys(initial).select(*RAW_KEY, F.struct(*[c for c in RAW_COLUMNS if c not in RAW_KEY]).alias("_i"))
    before = before.join(owners, F.col("_i.source_file") == F.col("_owner"), "left").drop("_owner")
    merged = before.join(written, RAW_KEY, "full_outer")
    was_written = F.col("_w").isNotNull()
    kept_without_gap = F.col("_i").isNotNull() & (
        F.col("_owner_order").isNull() | (F.col("_owner_order") > F.col("_first_order"))
    )
    survives = was_written | F.col("_owner_order").isNull()
    out = merged.filter(survives).select(
        *RAW_KEY,
        F.when(was_written, F.col("_w.payee")).otherwise(F.col("_i.payee")).alias("payee"),
        F.when(was_written, F.col("_w.description")).otherwise(F.col("_i.description")).alias("description"),
        F.when(was_written, F.col("_w.source_file")).otherwise(F.col("_i.source_file")).alias("source_file"),
        F.when(~was_written | kept_without_gap, F.col("_i.loaded_at")).otherwise(load_time).alias("loaded_at"),
    )
    return out.select(*RAW_COLUMNS)


#: What a load did to one row: removed it with the file's earlier rows, added it, or took it over from another file.
DELETED, INSERTED, TAKEN_OVER = "deleted", "inserted", "taken_over"


def file_changes(
    initial: DataFrame,
    conformed: DataFrame,
    files: DataFrame,
    table: str,
    load_time: Column,
) -> DataFrame:
    """Every change that loading ``files`` one at a time makes to one raw table.

    Takes the arguments of :func:`apply_file_loads` and describes the steps whose outcome that
    function gives. Returns ``load_order``, ``step`` (0 for a load's deletions, 1 for its writes), ``change`` and the row:
    as it was before a deletion, else as it is after the write.

    A file owns rows before its load only if they were there from the start. Such a row is
    deleted by that load unless an earlier one took it over. Later writers of a key always find it present.
    """
    applied = files.filter(F.col("status") == "loaded").select("source_file", "load_order")
    batch = dedup_keep_last(conformed.filter(F.col("kind") == F.lit(table))).join(applied, "source_file")
    row = F.struct("payee", "description", "source_file")
    writes = batch.select(*RAW_KEY, F.struct("load_order", row.alias("row")).alias("write"))
    first = batch.groupBy(*RAW_KEY).agg(F.min("load_order").alias("first_order"))
    owners = applied.select(F.col("source_file").alias("_owner"), F.col("load_order").alias("owner_order"))
    before = distinct_raw_keys(initial).select(*RAW_KEY, F.struct("payee", "description", "source_file", "loaded_at").alias("old"))
    before = before.join(owners, F.col("old.source_file") == F.col("_owner"), "left").drop("_owner")
    keys = before.join(first, RAW_KEY, "full_outer").withColumn(
        "deleted", F.col("owner_order").isNotNull() & (F.col("first_order").isNull() | (F.col("owner_order") <= F.col("first_order"))))
    gone = keys.filter("deleted").select(
        F.col("owner_order").alias("load_order"), F.lit(0).alias("step"), F.lit(DELETED).alias("change"), *RAW_KEY, "old.*")
    kept = F.col("old").isNotNull() & ~F.col("deleted")
    is_new = (F.col("write.load_order") == F.col("first_order")) & ~kept
    made = writes.join(keys.filter("first_order is not null"), RAW_KEY).select(
        "write.load_order", F.lit(1).alias("step"), F.when(is_new, INSERTED).otherwise(TAKEN_OVER).alias("change"), *RAW_KEY,
        "write.row.*", F.when(kept, F.col("old.loaded_at")).otherwise(load_time).alias("loaded_at"))
    return gone.unionByName(made).select("load_order", "step", "change", *RAW_COLUMNS)


def rows_after_load(initial: DataFrame, changes: DataFrame, load_order: Column) -> DataFrame:
    """A raw table as it stood right after the load with the given order.

    ``initial`` is the table before the first load and ``changes`` come from :func:`file_changes`.
    """
    last = changes.filter(F.col("load_order") <= load_order).groupBy(*RAW_KEY).agg(
        F.max_by(F.struct("change", *[c for c in RAW_COLUMNS if c not in RAW_KEY]), F.struct("load_order", "step")).alias("_last"))
    untouched = distinct_raw_keys(initial).join(last, RAW_KEY, "left_anti")
    present = last.filter(F.col("_last.change") != DELETED).select(*RAW_KEY, "_last.*")
    return untouched.select(*RAW_COLUMNS).unionByName(present.select(*RAW_COLUMNS))


def rows_written(conformed: DataFrame, files: DataFrame) -> DataFrame:
    """Rows each file writes into each table after the keep-last step.

    ``files`` carries source_file, table_name and status; rejected files write 0.
    """
    counts = (
        dedup_keep_last(conformed)
        .groupBy("source_file", F.col("kind").alias("table_name"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    out = files.join(counts, ["source_file", "table_name"], "left")
    n = F.when(F.col("status") == "loaded", F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0))
    return out.select("source_file", "table_name", "status", n.cast("bigint").alias("rows_written"))
