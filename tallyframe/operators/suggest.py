"""Category suggestions for raw rows that were loaded without a category.

A naive Bayes model over two kinds of features: the payee as a
whole (lower-cased, trimmed) and each lower-cased word of the description. It
is trained on the rows that carry a category, using their primary category as
the label. Counting is a grouped aggregation, so training scales with the
table; scoring joins each row's features to the (feature, label) counts and
finds the exact argmax without pairing every row with every label.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import primary_category


def _features(payee: Column, description: Column) -> Column:
    words = F.filter(
        F.split(F.lower(F.coalesce(description, F.lit(""))), r"(?U)[^\w]+"), lambda w: F.length(w) > 1
    )
    payee_feature = F.when(
        F.length(F.trim(payee)) > 0, F.array(F.concat(F.lit("p:"), F.lower(F.trim(payee))))
    ).otherwise(F.array())
    return F.array_distinct(F.concat(payee_feature, F.transform(words, lambda w: F.concat(F.lit("d:"), w))))


def train(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(feature, label, n) counts and (label, docs) totals."""
    rows = labelled.select(
        primary_category(F.col("category")).alias("label"),
        _features(F.col("payee"), F.col("description")).alias("features"),
    )
    counts = rows.select("label", F.explode("features").alias("feature")).groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts, rows.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))


# So many rows of the overall mix of labels are added to what was seen of a feature.
MIXED_ROWS = 100


def suggest(model: tuple[DataFrame, DataFrame], rows: DataFrame, ids: list[str]) -> DataFrame:
    """Most likely label per row (``ids`` identify a row), with its log score.

    A label scores log(share) plus, for each feature of the row, the log of how
    much more often the label comes with that feature than overall. The mix
    keeps rare features from outweighing the shares. Labels that never came with
    a feature all lose the same, so only labels met through the join and the
    commonest label can win. Rows with the same features are scored once.
    """
    counts, labels = model
    labels = labels.checkpoint(eager=True)
    total_docs = labels.agg(F.sum("docs")).first()[0] or 1
    top = labels.orderBy(F.col("docs").desc(), "label").first()
    share = F.col("docs") / F.lit(total_docs)
    lifts = counts.join(labels, "label").select(
        "feature", "label", share.alias("share"), F.log(1 + F.col("n") / share / MIXED_ROWS).alias("lift"))
    seen = counts.groupBy("feature").agg(F.sum("n").alias("seen"))
    told = rows.withColumn("_features", F.array_sort(_features(F.col("payee"), F.col("description"))))
    sets = told.select("_features").distinct()
    feats = sets.select("_features", F.explode("_features").alias("feature"))
    loss = feats.join(seen, "feature").groupBy("_features").agg(F.sum(F.log(1 + F.col("seen") / MIXED_ROWS)).alias("_loss"))
    best = feats.join(lifts, "feature").groupBy("_features", "label").agg(
        (F.log(F.first("share")) + F.sum("lift")).alias("score")).groupBy("_features").agg(
        F.max(F.struct("score", "label")).alias("_m"))
    common = F.struct(F.lit(math.log(top["docs"] / total_docs) if top else None).cast("double").alias("score"),
                      F.lit(top["label"] if top else None).cast("string").alias("label"))
    chosen = F.when(F.col("_m.score") >= common["score"], F.col("_m")).otherwise(common)
    scored = sets.join(best, "_features", "left").join(loss, "_features", "left").select(
        "_features", chosen["label"].alias("suggested_category"),
        (chosen["score"] - F.coalesce("_loss", F.lit(0.0))).alias("score"))
    return told.join(scored, "_features", "left").drop("_features")


def category_suggestion(raw_expense: DataFrame) -> DataFrame:
    """Suggested categories for the rows of raw_expense with an empty category."""
    labelled = raw_expense.filter(F.col("category") != F.lit(""))
    blank = raw_expense.filter(F.col("category") == F.lit(""))
    ids = ["txn_date", "category", "envelope", "amount"]
    model = train(labelled)
    out = suggest(model, blank.select(*ids, "payee", "description"), ids)
    return out.select("txn_date", "envelope", "amount", "payee", "description", "suggested_category", "score")


def held_out_accuracy(raw: DataFrame, fraction: float = 0.2, seed: int = 7) -> float:
    """Share of held-out categorised rows whose primary category is predicted."""
    ids = ["txn_date", "category", "envelope", "amount"]
    labelled = raw.filter(F.col("category") != F.lit(""))
    in_test = F.abs(F.xxhash64(*ids, F.lit(seed))) % 100 < int(fraction * 100)
    test = labelled.filter(in_test)
    model = train(labelled.filter(~in_test))
    predicted = suggest(model, test.select(*ids, "payee", "description"), ids)
    hits = predicted.select(
        F.avg((F.col("suggested_category") == primary_category(F.col("category"))).cast("double"))
    ).first()[0]
    return float(hits or 0.0)
