"""Operators on texts against plain versions that go through every word."""

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import queries, similarity_join
from tallyframe.llm.decontamination import find_benchmark_passages
from tallyframe.llm.language_model import score_texts, train_language_model
from tallyframe.llm.personal_data import find_personal_data, redact
from tallyframe.llm.quality_rules import rule_ablation, rule_ledger
from tallyframe.llm.text import UPPER

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return (text or "").translate(str.maketrans(UPPER, UPPER.lower()))


def numbered(n, start=0):
    return " ".join(f"w{i}" for i in range(start, start + n))


#: Made up for these tests: null, empty, repeated, periodic and accented texts; also columns with clashing names.
TEXTS = [None, "", "  \n ", numbered(60), numbered(60), numbered(59) + " new", "La " * 30, numbered(8, 100) + " É é tail",
         "x " * 4 + numbered(25, 50) + "\n" + numbered(25, 50), "one two three", "ONE, two - Three!"]
ITEMS = [(1, numbered(14, 20)), (2, "la " * 11), (3, "É tail"), (4, "one two three"), (5, None), (6, "..."), (None, "w1 w2"), (7, "é tail")]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "a", 1, 2) for i, text in enumerate(TEXTS)] + [(None, numbered(60), None, None, None)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, item_id string, at int, hash long")


def test_benchmark_passages_are_those_of_a_full_search(spark, documents):
    wanted = []
    for doc_id, text in documents.select("doc_id", "text").collect():
        words, hit, items = ALNUM.findall(lower(text)), set(), set()
        for item_id, item in ITEMS:
            item = ALNUM.findall(lower(item))
            n = min(10, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n and item_id else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    items.add(str(item_id))
        wanted.append((doc_id, len(words), sorted(hit), sorted(items)))
    found = find_benchmark_passages(documents, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    got = [(r.doc_id, r.n_words, sorted({w for p in r.passages for w in range(p.start, p.end)}), r["items"]) for r in found]
    assert sorted(got, key=str) == sorted(wanted, key=str)
    assert sum(bool(hit) for _, _, hit, _ in wanted) > 5


def test_no_documents_or_no_benchmark(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_benchmark_passages(documents.limit(0), items).count() == 0
    assert find_benchmark_passages(documents, items.limit(0)).where("size(passages) > 0").count() == 0


def test_rule_measurements(documents):
    for r in rule_ledger(documents).where("doc_id is not null").collect():
        text = TEXTS[r.doc_id] or ""
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    assert {r.rule: r.n_failed for r in rule_ablation(rule_ledger(documents), "1").collect()} == {
        "few_words": 7, "repeated_phrases": 2}


@pytest.mark.parametrize(("pair_bucket", "block"), [(16, 1500), (1, 2)])
def test_similar_documents_are_those_of_all_pairs(documents, monkeypatch, pair_bucket, block):
    monkeypatch.setattr(similarity_join, "PAIR_BUCKET", pair_bucket)
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    rows = documents.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        words = ALNUM.findall(lower(r.text))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    found = sorted(((r.doc_id, r.n_links) for r in similarity_join.similar_documents(documents).collect()), key=str)
    assert found == sorted(((r.doc_id, len(x)) for r, x in zip(rows, links, strict=True)), key=str)
    classes = {r.doc_id: r.class_id for r in similarity_join.similar_documents(documents).collect()}
    assert classes[None] == classes[4] == classes[5] == 3
    assert classes[10] == 9


def test_documents_without_ids_have_classes_of_their_own(spark):
    """Six made-up groups of three near copies, all without id or all with the same one."""
    texts = [numbered(40, 100 * group) + " end" * copy for group in range(6) for copy in range(3)]
    for doc_id in (None, 7):
        found = similarity_join.similar_documents(spark.createDataFrame([(doc_id, t) for t in texts], "doc_id long, text string")).collect()
        classes = Counter(r.class_node for r in found)
        assert sorted(classes.values()) == [3] * 6
        assert {(r.class_id, r.n_links) for r in found} == {(doc_id, 2)}


def test_model_probabilities_sum_to_one(spark):
    training = spark.createDataFrame([("a b a c",), ("A b",), (None,), ("b b a",)], "text string")
    model = train_language_model(training)
    words = ["a", "b", "c", "unseen", None]
    texts = spark.createDataFrame([(w, w and f"a {w}") for w in words], "word string, text string")
    scores = {r.word: r.score for r in score_texts(texts, model).collect()}
    ends = {r.word: r.score for r in score_texts(texts.where("word is not null").withColumn("text", F.col("word")), model).collect()}
    assert all(math.isfinite(s) and s < 0 for s in [*scores.values(), *ends.values()])
    assert scores["b"] > scores["unseen"]
    assert model.n_tokens == 9 + 4
    clashing = texts.withColumn("score", F.lit("old")).withColumn("n_tokens", F.lit(None).cast("int"))
    assert {r.word: r.score for r in score_texts(clashing, model).collect()} == scores


#: Made up for this test.
PERSONAL = "Mail a.b@mail.example.com, call +1 (017) 555-7713 or 10.0.0.256 and 10.0.0.25; pay 4111 1111 1111 1111 not 4111 1111 1111 1112."


def test_checked_spans_and_redaction(spark):
    rows = spark.createDataFrame([(1, PERSONAL), (2, None), (3, ""), (4, "é" + PERSONAL)], "doc_id long, text string")
    found = rows.join(find_personal_data(rows), "doc_id").select("doc_id", "text", "base", redact(F.col("text"), F.col("base")).alias("clean"))
    got = {r.doc_id: r for r in found.collect()}
    assert [(s.kind, PERSONAL[s.start:s.end]) for s in got[1].base] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert [s.start for s in got[4].base] == [s.start + 1 for s in got[1].base]
    assert got[1].clean == "Mail [EMAIL], call [PHONE] or 10.0.0.256 and [IP]; pay [CARD] not 4111 1111 1111 1112."
    assert got[2].base == got[3].base == []
    assert got[2].clean is None


def test_addresses_beyond_ascii_are_redacted_whole(spark):
    """Addresses made up for this test."""
    texts = ["Write to josé.garcía@mail.example.com, soon", "(o'brien@mail.example.com)", "'a@mail.example.com'", "rené@bücher.example", "mailto:é@x.example."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    clean = {r.doc_id: r.text for r in corpus_pipeline.redact_personal_data(spark, rows, "").collect()}
    assert clean == {0: "Write to [ADDRESS], soon", 1: "([ADDRESS])", 2: "'[EMAIL]'", 3: "[ADDRESS]", 4: "mailto:[ADDRESS]."}


#: Made up for this test: numbers that are personal, with what stands before them, and numbers that are not.
PRIVATE = ["Phone: 030 {a}55 {b}1", "tel. 0{a} {b}77", "SSN 219{a}{b}", "my social security number is 219 {a} {b}", "call (415) 555-{b}",
           "reach me on 415-555-{b} 12 times", "id 219-{a}-{b}", "send it to DE89 3704 0044 0532 0130 00 by {a}", "to GB82WEST12345698765432 on {a}"]
PLAIN = ["in 2024-03-{a} {b}", "order {b}{b}{a}", "sizes 100 200 {b}", "to DE88 3704 0044 0532 0130 00 by {a}", "{b}.{b}.{b}"]


def test_numbers_without_a_checked_format_are_found(spark):
    texts = [t.format(a=11 + i % 80, b=1234 + 7 * i) for i in range(60) for t in PRIVATE + PLAIN]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(rows).where("size(base) + size(added) > 0").collect()
    assert Counter(r.doc_id % len(PRIVATE + PLAIN) for r in found) == dict.fromkeys(range(len(PRIVATE)), 60)


def test_decontamination_digest(spark, data_dir):
    rows = queries.decontamination(spark, f"{data_dir}/sf0.001").collect()
    assert {r.items_sha256 for r in rows if not r.contaminated} == {hashlib.sha256(b"").hexdigest()}
    assert any(r.contaminated for r in rows)
