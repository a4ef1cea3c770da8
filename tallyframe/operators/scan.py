"""Ordered scans over a whole document that stay balanced when one document is huge.

A window partitioned by document alone would send every row of the largest
document to one task. The scans here split a document into chunks of pages,
scan each chunk in its own window, scan the much smaller table of chunk
summaries, and join the chunk offsets back. A chunk's size is bounded by the
number of pages it spans, whatever the document's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _chunk(page: str, pages_per_chunk: int) -> Column:
    return F.floor(F.col(page) / F.lit(pages_per_chunk)).cast("bigint")


def rank_through_document(
    df: DataFrame,
    order: list[str],
    out: str = "row_seq",
    doc: str = "source_file",
    page: str = "page",
    pages_per_chunk: int = 256,
) -> DataFrame:
    """Add ``out`` = 1-based rank of each row within its document by ``order``.

    ``order`` must start with ``page`` and end with a column that makes it
    unique within the document.
    """
    chunked = df.withColumn("_chunk", _chunk(page, pages_per_chunk))
    within = Window.partitionBy(doc, "_chunk").orderBy(*order)
    ranked = chunked.withColumn("_rn", F.row_number().over(within))
    sizes = chunked.groupBy(doc, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(doc).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(doc, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ranked.join(offsets, [doc, "_chunk"])
        .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_chunk", "_rn", "_offset")
    )


def count_before_page(
    df: DataFrame,
    out: str,
    doc: str = "source_file",
    page: str = "page",
    pages_per_chunk: int = 256,
) -> DataFrame:
    """For every page with rows, the number of rows on earlier pages of its document (doc, page, ``out``)."""
    pages = df.groupBy(doc, page).agg(F.count(F.lit(1)).alias("_n")).withColumn("_chunk", _chunk(page, pages_per_chunk))
    chunks = pages.groupBy(doc, "_chunk").agg(F.sum("_n").alias("_n"))

    def earlier(*group: str, order: str) -> Column:
        before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(before), F.lit(0))

    offsets = chunks.select(doc, "_chunk", earlier(doc, order="_chunk").alias("_offset"))
    within = pages.select(doc, page, "_chunk", earlier(doc, "_chunk", order=page).alias("_in_chunk"))
    return within.join(offsets, [doc, "_chunk"]).select(doc, page, (F.col("_offset") + F.col("_in_chunk")).alias(out))


def carry_last_through_document(
    df: DataFrame,
    value: str,
    order: list[str],
    out: str,
    doc: str = "source_file",
    page: str = "page",
    pages_per_chunk: int = 256,
) -> DataFrame:
    """Add ``out`` = the last non-NULL ``value`` at or before each row, in
    document order ``order`` (which must start with ``page``)."""
    chunked = df.withColumn("_chunk", _chunk(page, pages_per_chunk))
    upto = Window.partitionBy(doc, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = chunked.withColumn("_in_chunk", F.last(value, ignorenulls=True).over(upto))
    order_key = F.struct(*[F.col(c) for c in order])
    ends = chunked.groupBy(doc, "_chunk").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order_key)).alias("_end")
    )
    before = Window.partitionBy(doc).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    incoming = ends.select(doc, "_chunk", F.last("_end", ignorenulls=True).over(before).alias("_incoming"))
    return (
        scanned.join(incoming, [doc, "_chunk"])
        .withColumn(out, F.coalesce(F.col("_in_chunk"), F.col("_incoming")))
        .drop("_chunk", "_in_chunk", "_incoming")
    )
