"""From raw documents to packed training batches, stage by stage.

Each stage takes the documents that the one before kept, and its result is written
and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.decontamination import find_benchmark_passages
from tallyframe.llm.packing import pack_documents, word_lengths
from tallyframe.llm.personal_data import find_personal_data, redact
from tallyframe.llm.quality_rules import passes, rule_ledger
from tallyframe.llm.similarity_join import similar_documents
from tallyframe.llm.text import document_key, drop_keys


def _shared_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the latest quality policy accepts."""
    return drop_keys(docs, rule_ledger(docs).where(~passes()))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; documents without id come last.

    Rows are told apart by a number of their own, so that ids may be missing or repeated. Texts without words all stay.
    """
    path = f"{_shared_root(spark)}/rows-{uuid.uuid4().hex}"
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)  # numbers must not change between reads
    rows = spark.read.parquet(path)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("_row").alias("row"))
    classes = similar_documents(rows.select(order.alias("doc_id"), "text"))
    gone = classes.where("text_node is not null and n_links > 0 and doc_id.row != class_id.row")
    return rows.join(gone.select(F.col("doc_id.row").alias("_row")), "_row", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return drop_keys(docs, found.where("size(passages) > 0"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = find_personal_data(docs).select("doc_id", "text_key", F.concat("base", "added").alias("spans")).where("size(spans) > 0")
    found = found.dropDuplicates(["doc_id", "text_key"]).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans")
    met = docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]) & (document_key()[1] == found["_key"]), "left")
    text = F.when(F.col("spans").isNotNull(), redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return met.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Length bucket and batch of each document."""
    return pack_documents(word_lengths(docs))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in sf_dir; results between them go to the checkpoint folder."""
    folder, docs = f"{_shared_root(spark)}/pipeline-{uuid.uuid4().hex}", spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
