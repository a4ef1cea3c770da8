"""Packing documents into padded batches of similar length.

The lengths of all documents add up to one small histogram. Dynamic programming on
it finds the bucket boundaries with the least padding; inside each bucket, documents
form batches that stay within a token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tokens import SPACES, chunks, word_bounds

BUCKETS = 16
BUDGET = 32_768
#: Lengths up to twice this are told apart exactly, longer ones to this relative precision.
STEPS = 128
#: Documents of a bucket that one task arranges; each such part may leave one batch unfilled.
PART_ROWS = 50_000


def word_lengths(documents: DataFrame) -> DataFrame:
    """doc_id and n_tokens, the number of words of the whole text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_bounds(data, offsets, SPACES)[2] for _, _, data, offsets in chunks(batch["text"])]
            yield pa.record_batch([batch["doc_id"], pa.array(np.concatenate([np.zeros(0, np.int64), *words]))], ["doc_id", "n_tokens"])

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(count, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long")


def _step(length: Column) -> Column:
    """Number of the histogram step of a length: a few thousand for any lengths."""
    double = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)) / STEPS + 1e-12)), F.lit(0)).cast("int")
    return double * 2 * STEPS + F.floor(length / F.pow(F.lit(2.0), double)).cast("long")


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of the buckets, each one of the sorted lengths, for which the padding is least."""
    n = len(lengths)
    docs, best = np.concatenate([[0], np.cumsum(counts)]), np.full(n + 1, np.inf)
    best[0], cuts = 0, []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for end in range(1, n + 1):  # tokens with padding if the last bucket holds the steps from cut to end
            cost = best[:end] + (docs[end] - docs[:end]) * float(lengths[end - 1])
            cut[end] = int(np.argmin(cost))
            new[end] = cost[cut[end]]
        best = new
        cuts.append(cut)
    bounds, end = [], n
    for cut in reversed(cuts):
        bounds.append(int(lengths[end - 1]))
        end = cut[end]
    return sorted(bounds)


def pack_documents(lengths: DataFrame, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """Bucket and batch of each document.

    lengths needs doc_id and n_tokens; a null length counts as 0. Returns one row
    per row of lengths: doc_id, n_tokens, bucket, padded_to (tokens that each
    document of the bucket takes), part and batch. Documents with equal bucket,
    part and batch form a batch; together they take at most budget tokens, or the
    batch is one longer document. An empty table gives an empty result.
    """
    rows = lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).checkpoint()
    steps = rows.groupBy(_step(F.col("n_tokens")).alias("step")).agg(F.max("n_tokens").alias("top"), F.count("*").alias("n"))
    found = sorted((r.top, r.n) for r in steps.collect())  # some thousand steps at most
    if not found:
        found = [(0, 0)]
    tops, counts = (np.array(x) for x in zip(*found, strict=True))
    bounds = bucket_bounds(tops, counts, buckets)
    held = np.add.reduceat(counts, np.concatenate([[0], np.searchsorted(tops, bounds[:-1], "right")]))
    bucket = F.lit(len(bounds) - 1)
    for i in reversed(range(len(bounds) - 1)):
        bucket = F.when(F.col("n_tokens") <= bounds[i], i).otherwise(bucket)
    of_bucket = lambda values: F.get(F.array(*[F.lit(int(v)).cast("long") for v in values]), F.col("bucket"))
    placed = rows.withColumn("bucket", bucket).withColumn("padded_to", of_bucket(bounds)).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "n_tokens"), of_bucket(-(-held // PART_ROWS))).cast("int"))
    return placed.selectExpr(
        "doc_id", "n_tokens", "bucket", "padded_to", "part",
        "(row_number() over (partition by bucket, part order by n_tokens, doc_id) - 1)"
        f" div greatest({budget} div greatest(padded_to, 1), 1) as batch")
