"""Source divergence against a plain computation over all terms and pairs of sources."""

import re
from collections import Counter, defaultdict

import pytest

from tallyframe.llm import divergence
from tallyframe.llm.divergence import source_divergence
from tallyframe.llm.text import UPPER

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(documents, top=200):
    texts, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in documents:
        terms = TERM.findall((text or "").translate(str.maketrans(UPPER, UPPER.lower())))
        texts[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    rows = set()
    for lang, n_texts in texts.items():
        kept = [t for t, n in n_texts.items() if n >= 3]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        sources = {s: c for (of_lang, s), c in counts.items() if of_lang == lang}
        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            far = {o: sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in sources if o != s}
            own = {t: (p[s][t] - q[t]) ** 2 // q[t] for t in kept if sources[s][t] and p[s][t] > q[t]}
            for part, values, last in (("pair", far, None), ("term", own, top)):
                ranked = sorted(values, key=lambda i, v=values: (-v[i], i.encode()))[:last]
                rows |= {(lang, s, part, item, values[item], i + 1) for i, item in enumerate(ranked)}
    return rows


#: Made up for this test: terms met in one, two and three documents, in several chunks of one document, and no terms at all.
DOCUMENTS = [
    ("The cat, the (cat) sat-down", "en", "a"), ("the CAT sat-down é", "en", "b"), ("the dog É é", "en", "c"), ("cat's dog. dog!", "en", "c"),
    ("rare-one rare-two rare-three", "en", "a"), ("twice-a twice-b", "en", "a"), ("twice-c", "en", "b"), ("spread-a", "en", "a"), ("spread-b", "en", "b"),
    ("spread-c spread-c", "en", "c"), (None, "en", "empty"), ("123 ...", "en", None), ("the the", None, "a"), ("", None, "b"), ("alone", "de", "a"),
    ("the dog" * 3 + " 1" * 500, "en", "a")]


@pytest.mark.parametrize(("piece_bytes", "sources"), [(16_000_000, 100_000), (1, 0)])
def test_divergence_is_that_of_all_terms(spark, monkeypatch, piece_bytes, sources):
    monkeypatch.setattr(divergence, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(divergence, "BROADCAST_SOURCES", sources)
    rows = spark.createDataFrame([(*d, 1, 2) for d in DOCUMENTS], "text string, lang string, source string, n int, term int")
    found = source_divergence(rows.repartition(3)).collect()
    assert {tuple(r) for r in found} == plain(DOCUMENTS)
    assert len(found) == len(plain(DOCUMENTS)) > 20


def test_only_the_first_terms_are_returned(spark):
    rows = spark.createDataFrame(DOCUMENTS, "text string, lang string, source string")
    assert {tuple(r) for r in source_divergence(rows, top=1).collect()} == plain(DOCUMENTS, top=1)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
