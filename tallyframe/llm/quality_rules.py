"""Quality rules as a ledger: every rule is evaluated once and leaves one bit.

The ledger keeps the measurements and the failure bits of each document. A policy
names the rules that reject; applying another version, or asking what one rule
costs, needs bit operations on the ledger and no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import WHITESPACE, document_key, let, split_words

MIN_WORDS = 50

#: Rule name to the condition under which a document fails it. The position gives the bit, so new rules go last.
RULES: dict[str, str] = {
    "few_words": f"n_words < {MIN_WORDS}",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 5 * n_lines",
    "long_words": "word_chars > 12 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "capitals": "10 * n_capital_runs > 3 * n_words",
}
BASE = ("few_words", "repeated_phrases")
#: Policy version to the rules that reject.
POLICIES: dict[str, tuple[str, ...]] = {
    "1": BASE,
    "2": (*BASE, "symbols", "repeated_lines", "long_words", "short_words", "capitals"),
}
LATEST = "2"


def mask(rules: Iterable[str]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _equal(x: Column, other: Column) -> Column:
    return F.coalesce(x == other, F.lit(False))


def _repeated_words(words: Column, window: int = 3, few: int = 24) -> Column:
    """Words lying in a run of window words that the text holds more than once.

    With few distinct repeated runs each run is looked up among them; with more,
    runs are sorted together with their places. Both ways give the same count.
    """
    def runs(hashes: Column) -> Column:
        return F.slice(F.transform(hashes, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, window)])),
                       1, F.greatest(F.size(hashes) - (window - 1), F.lit(0)))

    def twice(run: Column) -> Column:
        return let(F.sort_array(run), lambda s: F.array_distinct(F.filter(s, lambda x, i: _equal(x, F.get(s, i - 1)))))

    def by_lookup(run: Column, found: Column) -> Column:
        return F.array_compact(F.transform(run, lambda x, i: F.when(F.array_contains(found, x), i)))

    def by_sorting(run: Column) -> Column:
        placed = F.array_sort(F.transform(run, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return let(placed, lambda p: F.sort_array(F.transform(F.filter(
            p, lambda x, i: _equal(x["hash"], F.get(p, i - 1)["hash"]) | _equal(x["hash"], F.get(p, i + 1)["hash"])),
            lambda x: x["at"])))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda x, i: F.least(F.coalesce(F.get(starts, i + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(run: Column, found: Column) -> Column:
        return (F.when(F.size(found) == 0, 0).when(F.size(found) <= few, let(by_lookup(run, found), covered))
                .otherwise(let(by_sorting(run), covered)))

    return let(F.transform(words, lambda w: F.xxhash64(w)),
               lambda h: let(runs(h), lambda r: let(twice(r), lambda found: count(r, found))))


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Measurements and failure bits of each document.

    documents needs doc_id and text; other columns are ignored. Returns one row
    per row of documents: doc_id, text_key, the measurements and failures, a
    bigint with bit i set if rule i of RULES fails. A null text counts as empty:
    it has no words and fails few_words only.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = f"[^{WHITESPACE[1:]}"
    split = documents.select(*document_key(), text.alias("text"), split_words(text, WHITESPACE).alias("words"),
                             F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word)).alias("lines"))
    measured = split.select(
        "doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"[A-Z]{2,}+")).cast("long").alias("n_capital_runs"))
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, fails in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str = LATEST) -> Column:
    """Whether a ledger row fails none of a policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def rule_ablation(ledger: DataFrame, policy: str = LATEST) -> DataFrame:
    """What each rule of a policy costs: documents it rejects, and those that no other rule rejects.

    Returns one row per rule: rule, n_failed, n_only. An empty ledger gives zeros.
    """
    enforced = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = ledger.groupBy(enforced.alias("failed")).agg(F.count("*").alias("n"))
    sums = []
    for rule in POLICIES[policy]:
        bit = mask([rule])
        sums += [F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(bit)) != 0, F.col("n"))), F.lit(0)).alias(f"{rule}_failed"),
                 F.coalesce(F.sum(F.when(F.col("failed") == bit, F.col("n"))), F.lit(0)).alias(f"{rule}_only")]
    one = counts.agg(*sums)
    rules = [F.struct(F.lit(r).alias("rule"), F.col(f"{r}_failed").alias("n_failed"), F.col(f"{r}_only").alias("n_only"))
             for r in POLICIES[policy]]
    return one.select(F.inline(F.array(*rules)))
