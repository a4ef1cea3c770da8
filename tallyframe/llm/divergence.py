"""How the words of each source differ from those of the other sources of its language.

Texts are counted in whitespace-separated chunks. A chunk is cut into terms once,
however often it occurs, and its terms take over its counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import char_class, split_words

NOT_LETTERS = "".join(chr(c) for c in range(0x80) if not chr(c).isalpha())
NOT_LETTER = char_class(map(ord, NOT_LETTERS))
#: Bytes of text that are counted at once; bounds the memory of a task.
PIECE_BYTES = 8_000_000
#: Shares are whole numbers of this part of one.
UNIT = 1_000_000_000
#: Up to this many sources, in all languages, their totals are sent to every task; more are joined by shuffle.
BROADCAST_SOURCES = 100_000


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows holding up to PIECE_BYTES of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _chunk_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and chunk: occurrences, documents, and the first and last document.

    Chunks are counted in lower case (A-Z only) and without the characters at their ends that belong to no term.
    """
    for rows in _pieces(batches):
        words = pc.ascii_split_whitespace(rows["text"])
        row, word = pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words).dictionary_encode()
        chunk = pc.ascii_trim(pc.ascii_lower(word.dictionary), characters=NOT_LETTERS).dictionary_encode()
        code, n_chunks = chunk.indices.to_numpy()[word.indices.to_numpy()], len(chunk.dictionary)
        in_row, n = np.unique(row.astype(np.int64) * n_chunks + code, return_counts=True)
        if not len(in_row):
            continue
        row, code = np.divmod(in_row, n_chunks)
        lang, source = rows["lang"].dictionary_encode(), rows["source"].dictionary_encode()
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        key = group[row] * n_chunks + code
        order = np.argsort(key, kind="stable")  # documents stay in order within a chunk
        row, n, key = row[order], n[order], key[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        last, ids = np.r_[first[1:], len(key)] - 1, rows["id"].to_numpy()
        counts = pa.RecordBatch.from_arrays(
            [rows["lang"].take(pa.array(row[first])), rows["source"].take(pa.array(row[first])), chunk.dictionary.take(pa.array(key[first] % n_chunks)),
             pa.array(np.add.reduceat(n, first)), pa.array(last - first + 1), pa.array(ids[row[first]]), pa.array(ids[row[last]])],
            ["lang", "source", "chunk", "n", "docs", "low", "high"])
        yield counts.filter(pc.not_equal(counts["chunk"], ""))


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences of each term by language and source, for terms in at least three documents of the language.

    lang_n counts the whole language; leads marks one row of each term of a language.

    documents needs text, lang and source, null being empty; every row is a document. They should
    come from stored files, so that rows keep their order when a lost task runs again.
    Terms are runs of letters and of characters from U+0080 on, with A-Z in lower case.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")], F.monotonically_increasing_id().alias("id"))
    chunks = texts.mapInArrow(_chunk_counts, "lang string, source string, chunk string, n long, docs long, low long, high long")
    chunks = chunks.groupBy("lang", "source", "chunk").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.min("low").alias("low"), F.max("high").alias("high")).checkpoint()
    # Most chunks are one term. The others are cut once each, however many sources use them.
    plain = ~F.col("chunk").rlike(NOT_LETTER)
    cut = chunks.where(~plain).select("chunk").distinct().select("chunk", split_words(F.col("chunk"), NOT_LETTER).alias("terms"))
    terms = chunks.where(plain).withColumnRenamed("chunk", "term").unionByName(
        chunks.join(cut, "chunk").select("lang", "source", F.explode("terms").alias("term"), "n", "docs", "low", "high"))
    # Low and high are all documents of a chunk that one or two have. Three documents have a term if one of its chunks
    # is in three, or if any document is neither the first nor the last.
    everywhere = Window.partitionBy("lang", "term")
    terms = terms.withColumns({
        "first": F.min("low").over(everywhere), "last": F.max("high").over(everywhere),
        "lang_n": F.sum("n").over(everywhere), "leads": F.col("source") == F.min("source").over(everywhere)})
    between = [~F.col(c).isin(F.col("first"), F.col("last")) for c in ("low", "high")]
    terms = terms.withColumn("kept", F.max((F.col("docs") >= 3) | between[0] | between[1]).over(everywhere)).where("kept")
    return terms.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.first("lang_n").alias("lang_n"), F.first("leads").alias("leads"))


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term in billionths, at least 1; exact for any count."""
    share = F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"), (total + n_terms).cast("decimal(20,0)"))
    return F.when(n_terms > 0, share + 1).otherwise(F.lit(1)).cast("long")


def _gap(p: Column, q: Column) -> Column:
    """Squared difference of two shares in parts of the second."""
    return F.call_function("div", (p - q) * (p - q), q)


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of the gaps over all kept terms, for every two sources of a language.

    Only terms that both sources use are looked at one by one. For the others one share, or both, is that of a
    term that does not occur; those sums follow from how often each share occurs in a source.
    """
    one, two = [groups.select("lang", *[F.col(c).alias(f"{c}_{i}") for c in ("source", "none", "n_used")], "n_terms") for i in "ab"]
    pairs = one.join(two.drop("n_terms"), "lang").where("source_a != source_b")

    a, b = [counts.select("lang", "term", *[F.col(c).alias(f"{c}_{i}") for c in ("source", "p", "none")]) for i in "ab"]

    def both(p: str, q: str) -> Column:
        p_none, q_none = F.col(f"none_{p}"), F.col(f"none_{q}")
        p, q = F.col(f"p_{p}"), F.col(f"p_{q}")
        return F.sum(_gap(p, q) - _gap(p, q_none) - _gap(p_none, q) + _gap(p_none, q_none))

    met = a.join(b, ["lang", "term"]).where("source_a < source_b")
    met = met.groupBy("lang", "source_a", "source_b").agg(both("a", "b").alias("ab"), both("b", "a").alias("ba"))
    used = met.select("lang", F.inline(F.array(
        F.struct("source_a", "source_b", F.col("ab").alias("value")),
        F.struct(F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), F.col("ba").alias("value")))))

    shares = counts.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    ours = shares.withColumnRenamed("source", "source_a").join(two.select("lang", "source_b", "none_b"), "lang").where("source_a != source_b")
    ours = ours.select("lang", "source_a", "source_b", (F.col("times") * _gap(F.col("p"), F.col("none_b"))).alias("value"))
    theirs = shares.withColumnRenamed("source", "source_b").join(one.select("lang", "source_a", "none_a"), "lang").where("source_a != source_b")
    theirs = theirs.select("lang", "source_a", "source_b", (F.col("times") * _gap(F.col("none_a"), F.col("p"))).alias("value"))
    unused = pairs.select("lang", "source_a", "source_b", (
        (F.col("n_terms") - F.col("n_used_a") - F.col("n_used_b")) * _gap(F.col("none_a"), F.col("none_b"))).alias("value"))
    parts = used.unionByName(ours).unionByName(theirs).unionByName(unused)
    return parts.groupBy("lang", F.col("source_a").alias("source"), F.col("source_b").alias("item")).agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, top: int = 200) -> DataFrame:
    """Which sources of a language differ most from each source, and by which words.

    Shares of terms are smoothed by one and counted in billionths; all arithmetic is exact. Returns lang,
    source, part, item, value and rank. Part ``pair`` compares the source with each other source of its language
    over all kept terms (see term_counts). Part ``term`` holds the ``top`` terms that the source uses more than its
    language does. Ties rank by item. No documents give no rows; a source without terms still has its pairs.
    """
    counts = term_counts(documents).checkpoint()
    names = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("n_used"), F.count_if("leads").alias("n_led"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("n_led").alias("n_terms"))
    groups = names.join(groups, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = groups.withColumn("none", _share(F.lit(0), F.col("total"), F.col("n_terms"))).checkpoint()
    totals = F.broadcast(groups) if groups.count() <= BROADCAST_SOURCES else groups
    shares = counts.join(totals, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q")).checkpoint()

    by_value = Window.partitionBy("lang", "source")
    pairs = _pairs(shares, groups).withColumn("part", F.lit("pair"))
    pairs = pairs.withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "item")))
    terms = shares.where("p > q")
    terms = terms.select("lang", "source", F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"), F.lit("term").alias("part"))
    terms = terms.withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "item"))).where(F.col("rank") <= top)
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
