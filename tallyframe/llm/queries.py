"""Named queries over a folder of tables, one per operator of this package."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.chat import format_conversations
from tallyframe.llm.decontamination import find_benchmark_passages
from tallyframe.llm.divergence import source_divergence
from tallyframe.llm.language_model import score_texts, train_language_model
from tallyframe.llm.licenses import find_licenses
from tallyframe.llm.packing import pack_documents, word_lengths
from tallyframe.llm.personal_data import CHECKED, find_personal_data
from tallyframe.llm.quality_model import score_quality
from tallyframe.llm.quality_rules import BASE, mask, passes, rule_ledger
from tallyframe.llm.similarity_join import similar_documents
from tallyframe.llm.token_counts import count_tokens, read_vocabulary
from tallyframe.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in a passage shared with the benchmark, and the items concerned."""
    found = find_benchmark_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    covered = F.array_distinct(F.flatten(F.transform(
        "passages", lambda p: F.sequence(p["start"], p["end"] - 1))))
    return found.select(
        "doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("passages") > 0).alias("contaminated"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failure bits and the latest policy's verdict on each document."""
    ledger = rule_ledger(_table(spark, sf_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(F.lit(mask(BASE))) != 0).alias("base_failed"), passes().alias("kept"), "failures")


def _fold(folds: int = 5) -> Column:
    """A fixed part of the documents for each remainder."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _kind_is(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of checked spans by kind, and all spans of personal data in each document."""
    found = find_personal_data(_table(spark, sf_dir, "documents"))
    counts = [F.size(F.filter("base", _kind_is(k))).cast("long").alias(f"n_{k}") for k in CHECKED]
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("base")), 256).alias("base_sha256"),
                        _span_list(F.concat("base", "added")).alias("spans"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of each document under a model counted on four fifths of them."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", F.coalesce(_fold() == 1, F.lit(False)).alias("held_out"), "text")
    model = train_language_model(documents.where(~F.col("held_out")))
    return score_texts(documents, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def similarity_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near copies of each document, and how many documents it is similar to."""
    return similar_documents(_table(spark, sf_dir, "documents")).select("doc_id", "class_id", "n_links")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of good quality of each document; a fifth of the labels is held out."""
    labels = _table(spark, sf_dir, "labels").select("doc_id", "quality")
    scores = score_quality(_table(spark, sf_dir, "documents"), labels.where(_fold() != 0))
    return scores.select("doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that documents are or declare."""
    return find_licenses(_table(spark, sf_dir, "documents"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and tokens of each document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    vocab = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(_table(spark, sf_dir, "documents"), vocab)


def packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length bucket and batch of each document."""
    return pack_documents(word_lengths(_table(spark, sf_dir, "documents")))


def chat_format(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conversations with their roles repaired, as text."""
    return format_conversations(_table(spark, sf_dir, "conversations"))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the words that set each source off."""
    return source_divergence(_table(spark, sf_dir, "documents"))


def exact_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
