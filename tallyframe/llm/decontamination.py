"""Finding benchmark passages in training documents by winnowed fingerprints.

Of every run of consecutive word grams that fits one window, the smallest gram
hash is kept. A window that occurs in a document therefore keeps the same gram on
both sides, so joining the kept hashes finds every shared window; each hit is then
extended word by word and counts only if it covers a whole window.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import NOT_ALNUM, document_key, let, lower_ascii, split_words

WINDOW = 10
GRAM = 8
#: Benchmark fingerprints broadcast at once, about 300 bytes each; more are joined in several blocks.
BLOCK_FINGERPRINTS = 200_000


def _merged(values: Column, step: int, merge: Callable[[Column, Column], Column]) -> Column:
    """Each value merged with the one step places later; the last ones stay incomplete."""
    return F.transform(values, lambda x, i: merge(x, F.get(values, i + step)))


def _gram_hashes(hashes: Column, size: int) -> Column:
    """Hash of the size words from each word on, built from two shorter runs that may overlap."""
    def grow(grams: Column, covered: int) -> Column:
        if covered == size:
            return grams
        step = min(covered, size - covered)
        return let(_merged(grams, step, F.xxhash64), lambda g: grow(g, covered + step))

    return let(hashes, lambda h: grow(h, 1))


def _window_hashes(hashes: Column, window: int, gram: int) -> Column:
    """Smallest gram hash of the window that starts at each word.

    Near the end, windows and grams reach past the last word. What they hash
    may meet a fingerprint by chance, and then fails the word comparison.
    """
    def smallest(lows: Column, covered: int) -> Column:
        if covered == window - gram + 1:
            return lows
        step = min(covered, window - gram + 1 - covered)
        return let(_merged(lows, step, F.least), lambda x: smallest(x, covered + step))

    return let(_gram_hashes(hashes, gram), lambda g: smallest(g, 1))


def _word_hashes(words: Column) -> Column:
    # lower() also folds letters beyond A-Z: such words only meet as candidates, the comparison tells them apart
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _offset(words: Column, gram: int, value: Column) -> Column:
    """Where in a window the gram with this hash first starts."""
    return (F.array_position(_gram_hashes(_word_hashes(words), gram), value) - 1).cast("int")


def _run(item: Column, document: Column) -> Column:
    """How many words two lists share from their start on."""
    same = F.zip_with(item, document, lambda a, b: a.eqNullSafe(lower_ascii(b)))
    return let(F.array_position(same, False), lambda p: F.when(p == 0, F.size(item)).otherwise(p - 1)).cast("int")


def _gram_of(need: int, window: int, gram: int) -> int:
    return gram if need == window else need


def benchmark_fingerprints(benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """The smallest gram of each item window with the words around it.

    An item of fewer than window words is one window and one gram; need is the
    number of words in the window.
    """
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                              F.transform(split_words(F.col("text"), NOT_ALNUM), lower_ascii).alias("item"))
             .where("item_id is not null and size(item) > 0"))
    windows = (items.withColumn("need", F.least(F.size("item"), F.lit(window)))
               .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("item") - F.col("need"))))
               .withColumn("words", F.slice("item", F.col("start") + 1, F.col("need"))))
    parts = []
    for need in range(1, window + 1):
        size = _gram_of(need, window, gram)
        grams = F.slice(_gram_hashes(_word_hashes(F.col("words")), size), 1, need - size + 1)
        parts.append(windows.where(F.col("need") == need).withColumn("hash", F.array_min(grams))
                     .withColumn("at", F.col("start") + _offset(F.col("words"), size, F.col("hash"))))
    before = F.least("at", F.lit(window - gram))
    return reduce(DataFrame.unionByName, parts).select(
        "hash", "need", "item_id", F.reverse(F.slice("item", F.col("at") - before + 1, before)).alias("before"),
        F.slice("item", F.col("at") + 1, F.lit(window)).alias("after")).distinct()


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Passages of benchmark items in each document.

    documents needs doc_id and text, benchmark item_id and text; other columns
    are ignored. An item shorter than window words is one window of its own
    length. Returns one row per document: doc_id, text_key, n_words, items
    (ids as sorted strings) and passages (distinct start and end word, end
    exclusive; they may overlap). Null and empty texts have no words and no
    passages; items without id or words are never found; repeated document
    rows each give a row.
    """
    marks = benchmark_fingerprints(benchmark, window, gram)
    counts = {window: 0} | {r.need: r["count"] for r in marks.groupBy("need").count().collect()}  # window rows at most
    hashed = documents.select(*document_key(), split_words(F.col("text"), NOT_ALNUM).alias("words")).withColumn(
        "hashes", _word_hashes(F.col("words")))
    reach = window - gram
    parts = []
    for need, count in sorted(counts.items(), reverse=True):
        size, blocks = _gram_of(need, window, gram), -(-count // BLOCK_FINGERPRINTS) or 1
        # The first place stands for the document itself, so that those without a hit need no second scan.
        # A column of its own keeps the exploding in generated code, where words are copied only for hits; the
        # outer form keeps the optimizer from computing the fingerprints again for a filter on empty arrays.
        prints = F.concat(F.array(F.lit(None).cast("long")), _window_hashes(F.col("hashes"), need, size))
        places = hashed.select("doc_id", "text_key", "words", prints.alias("prints")).select(
            "doc_id", "text_key", "words", F.posexplode_outer("prints").alias("place", "hash"))
        for block in range(blocks):
            part = marks.where((F.col("need") == need) & (F.pmod("hash", F.lit(blocks)) == block))
            kept = F.col("item_id").isNotNull()
            met = places.join(F.broadcast(part), "hash", "left").where(kept if parts else kept | (F.col("place") == 0))
            skip = F.greatest(F.col("place") - 1 - reach, F.lit(0))
            met = met.select("doc_id", "text_key", "place", "hash", "item_id", "need", "before", "after",
                             F.size("words").cast("long").alias("n_words"), skip.alias("skip"),
                             F.slice("words", skip + 1, F.lit(2 * reach + window)).alias("around"))
            at = F.greatest(F.col("place") - 1, F.lit(0)) - F.col("skip")
            parts.append(met.withColumn("at", at + _offset(F.slice("around", at + 1, F.lit(need)), size, F.col("hash")))
                         if need == window else met.withColumn("at", at))
    back = F.least("at", F.lit(reach))
    hits = reduce(DataFrame.unionByName, parts).select(
        "doc_id", "text_key", "place", "item_id", "need", "n_words", (F.col("skip") + F.col("at")).alias("at"),
        _run(F.col("before"), F.reverse(F.slice("around", F.col("at") - back + 1, back))).alias("back"),
        _run(F.col("after"), F.slice("around", F.col("at") + 1, F.lit(window))).alias("ahead"))
    real = F.col("back") + F.col("ahead") >= F.col("need")
    span = F.struct((F.col("at") - F.col("back")).alias("start"), (F.col("at") + F.col("ahead")).alias("end"))
    return (hits.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set(F.when(real, F.col("item_id")))).alias("items"),
        F.sort_array(F.collect_set(F.when(real, span))).alias("passages"),
        F.count_if(F.col("place") == 0).alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies", "copy"))
