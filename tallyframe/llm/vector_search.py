"""Exact search for the vectors with the greatest inner product.

Everything is scored. Histograms of the scores, narrowed pass by pass, locate the k-th greatest score of each
query; a last pass keeps the rows that reach it. Scores are computed anew in each pass and never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.storage import table_folder

#: Queries that are scored in one pass. They and their results are all that the driver holds.
QUERIES = 4096
#: Vectors scored at once in a task; with QUERIES this bounds its memory.
VECTORS = 512
BINS = 512


def _whole_vectors(batch: pa.RecordBatch, scale: int, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and floor(scale * x) of the usable vectors; missing components are 0."""
    ids, vectors = batch.column(0), batch.column(1)
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    parts = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # a null becomes NaN
    usable[row[~np.isfinite(parts)]] = False
    width = int(lengths[usable].max(initial=0)) if width is None else width
    inside = usable[row] & (at < width)
    whole = np.zeros((len(lengths), width))
    whole[row[inside], at[inside]] = np.floor(parts[inside] * scale)
    return ids.fill_null(0).to_numpy(zero_copy_only=False)[usable], whole[usable]


def _scores(batches: Iterator[pa.RecordBatch], scale: int, ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Vector ids, their scores with every query, and which pairs count, in blocks."""
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS):
            found, vectors = _whole_vectors(batch.slice(start, VECTORS), scale, queries.shape[1])
            vectors = vectors.astype(queries.dtype)
            yield found, (queries @ vectors.T).astype(np.int64), ids[:, None] != found[None, :]


def _histogram(k: int, scale: int, ids: np.ndarray, queries: np.ndarray, low: np.ndarray, span: int, width: int) -> Callable:
    """Counts of the scores from low to low + span for each query, in bins of the given width.

    The k-th greatest score of all is not below that of one task, so a task leaves out the bins below its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ids), BINS), np.int64)
        for _, scores, valid in _scores(batches, scale, ids, queries):
            above = scores - low[:, None]
            row, col = np.nonzero(valid & (above >= 0) & (above < span))
            counts += np.bincount(row * BINS + above[row, col] // width, minlength=counts.size).reshape(counts.shape)
        above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        row, col = np.nonzero((counts > 0) & (above < k))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(col), pa.array(counts[row, col])], ["query", "bin", "n"])

    return count


def _reaching(k: int, scale: int, ids: np.ndarray, queries: np.ndarray, kth: np.ndarray) -> Callable:
    """Rows above the k-th greatest score, and those at it with the smallest ids."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((3, 0), np.int64)  # query, id, score
        for found, scores, valid in _scores(batches, scale, ids, queries):
            row, col = np.nonzero(valid & (scores >= kth[:, None]))
            rows = np.concatenate([rows, np.stack([row, found[col], scores[row, col]])], 1)
            rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
            first = np.searchsorted(rows[0], rows[0])
            rows = rows[:, np.arange(rows.shape[1]) - first < k]
        yield pa.RecordBatch.from_arrays([pa.array(ids[rows[0]]), pa.array(rows[1]), pa.array(rows[2])], ["query_id", "vec_id", "score"])

    return keep


def _longest(scale: int) -> Callable:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS):
                _, vectors = _whole_vectors(batch.slice(start, VECTORS), scale)
                squares = np.square(vectors).sum(1)
                yield pa.RecordBatch.from_arrays([pa.array([squares.max(initial=0.0)])], ["square"])

    return measure


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The k rows of vectors with the greatest inner product with each query.

    Both tables need vec_id (long) and embedding. Components x count as floor(scale * x), so scores are whole
    numbers; ties go to the smaller vec_id. A query does not find rows with its own id. Rows without
    id, without vector, or with a component that is null or not finite take no part, and missing components of shorter
    vectors are 0. Repeated rows are rows of their own among the vectors and one query among the queries. Returns query_id, rank, vec_id
    and score; fewer than k rows where there are fewer vectors, and none for empty tables. Scores beyond 64 bits raise an error.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    queries = queries.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    longest = vectors.unionAll(queries).mapInArrow(_longest(scale), "square double").agg(F.max("square")).first()[0] or 0.0
    if longest >= 2.0**62:
        raise ValueError("scores of these vectors exceed 64 bits; use a smaller scale")
    exact = np.float64 if longest < 2.0**52 else np.int64  # no score exceeds the longest vector's square
    reach = int(longest) + 1

    folder = table_folder(spark, "nearest")
    found = "query_id long, vec_id long, score long"
    spark.createDataFrame([], found).write.parquet(folder)
    n_blocks = -(-queries.count() // (QUERIES // 2))  # ids are dealt by hash; blocks stay well below QUERIES
    for block in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block).toArrow().combine_chunks().to_batches()
        if not rows:
            continue
        ids, whole = _whole_vectors(rows[0], scale)
        ids, first = np.unique(ids, return_index=True)
        whole = whole[first].astype(exact)
        low, need, width = np.full(len(ids), -reach), np.full(len(ids), k), 2 * reach + 1
        while width > 1:
            span, width = width, -(-width // BINS)
            counts = vectors.mapInArrow(_histogram(k, scale, ids, whole, low, span, width), "query long, bin long, n long")
            counts = counts.groupBy("query", "bin").agg(F.sum("n").alias("n"))
            above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("n")
            wanted = spark.createDataFrame([(i, int(n)) for i, n in enumerate(need)], "query long, need long")
            bins = counts.withColumn("above", above).join(wanted, "query").where("above < need")
            bins = bins.groupBy("query").agg(F.min("bin").alias("bin"), F.max("above").alias("above")).toPandas()
            at = bins["query"].to_numpy()
            low[at] += bins["bin"].to_numpy() * width
            need[at] -= bins["above"].to_numpy()
        vectors.mapInArrow(_reaching(k, scale, ids, whole, low), found).write.mode("append").parquet(folder)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.schema(found).parquet(folder).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
