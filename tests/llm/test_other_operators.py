"""Token counts, packing, chat repair, licences, quality scores and the pipeline."""

import itertools
import math
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import chat, packing, queries
from tallyframe.llm.licenses import ISC, MIT, find_licenses, known_licenses, read_licenses
from tallyframe.llm.token_counts import WORD_START, count_tokens, vocabulary


def test_token_counts_equal_best_paths_word_by_word(spark):
    pieces = {p.encode(): -math.log(k + 2) for k, p in enumerate(["▁", "▁a", "a", "b", "ab", "ba", "▁ab", "é", "bab", "aba"])}
    lowest = min(pieces.values()) - 10

    def best(word):
        data = WORD_START + word.encode()
        found = [(0.0, 0)] + [(-math.inf, 0)] * len(data)
        for end in range(1, len(data) + 1):
            for start in range(end - 1, -1, -1):
                score = pieces.get(data[start:end], lowest if end - start == 1 else -math.inf)
                if found[start][0] + score > found[end][0]:
                    found[end] = (found[start][0] + score, found[start][1] + 1)
        return found[-1][1]

    words = ["".join(w) for n in range(1, 6) for w in itertools.product("abé", repeat=n)]
    texts = [" ".join(words), "ab\n\tabab  x", "", None, "b" * 300]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(rows, vocabulary(pieces)).collect()}
    assert got == {i: (len((t or "").split()), sum(map(best, (t or "").split()))) for i, t in enumerate(texts)}


def test_bucket_bounds_have_the_least_padding():
    rng = np.random.default_rng(1)
    lengths, counts = np.sort(rng.choice(60, 9, False)) + 1, rng.integers(1, 9, 9)

    def padded(bounds):
        return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts, strict=True))

    best = min(padded((*some, lengths[-1])) for some in itertools.combinations(lengths[:-1], 2))
    assert padded(packing.bucket_bounds(lengths, counts, 3)) == best


def test_batches_stay_within_the_budget(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") * 7919 % 900).alias("n_tokens")).unionAll(
        spark.sql("select null, null union all select 5, 5000"))
    packed = packing.pack_documents(rows, buckets=6, budget=2000).cache()
    assert packed.count() == 3002
    batches = packed.groupBy("bucket", "part", "batch").agg(F.sum("padded_to").alias("size"), F.count("*").alias("n"))
    assert batches.where("size > 2000 and n > 1").count() == 0
    assert packed.where("n_tokens > padded_to").count() == 0
    assert packing.pack_documents(rows.limit(0)).count() == 0


@pytest.mark.parametrize("part", [500, 2])
def test_repair_is_the_cheapest_whatever_the_parts(spark, monkeypatch, part):
    """Roles made up for this test."""
    monkeypatch.setattr(chat, "PART_TURNS", part)
    orders = {"fine": "sua", "twice": "uuau", "late": "uasua", "odd": "axuaauss", "open": "a"}
    names = {"s": "system", "u": "user", "a": "assistant", "x": None}
    rows = [(c, i, names[r], f"t{i}", 0) for c, order in orders.items() for i, r in enumerate(order)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, part int")).collect()
    cost = {c: sum(r.cost for r in found if r.conv_id == c) for c in orders}
    text = {c: "".join(r.rendered for r in sorted(found, key=lambda r: r.part) if r.conv_id == c) for c in orders}
    assert cost == {c: chat.repair_roles([names[r] or "" for r in order])[0] for c, order in orders.items()}
    assert text["fine"] == "<|system|>\nt0<|end|>\n<|user|>\nt1<|end|>\n<|assistant|>\nt2<|end|>\n"
    assert text["twice"] == "<|user|>\nt0\nt1<|end|>\n<|assistant|>\nt2<|end|>\n<|user|>\nt3<|end|>\n"
    for c, order in orders.items():
        roles = [x.split("|>")[0] for x in text[c].split("<|") if x.split("|>")[0] != "end"][1:]
        assert all(b in chat.AFTER[a] for a, b in zip(["", *roles], roles, strict=False))
        assert all(f"t{i}" in text[c] for i in range(len(order)))


def test_parts_are_bounded_where_turn_numbers_repeat(spark, monkeypatch):
    """Turns made up for this test."""
    monkeypatch.setattr(chat, "PART_TURNS", 7)
    rows = [(c, turn, "user", f"<{i:03}>") for c, turn in ((None, 0), (None, None), ("a", 3)) for i in range(50)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string").repartition(5)).collect()
    for c, n in ((None, 100), ("a", 50)):
        parts = sorted((r for r in found if r.conv_id == c), key=lambda r: r.part)
        assert [r.n_turns for r in parts] == [7] * (n // 7) + [n % 7]
        assert re.findall("<([0-9]+)>", "".join(r.rendered for r in parts)) == [f"{i:03}" for i in range(50)] * (n // 50)


def test_licences_by_digest(spark):
    texts = [f"Copyright (c) 2020 Somebody\n\n{MIT.upper()}", ISC.replace(",", ""), "Prose.\nReleased under the MIT license", MIT[:-9], "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.license, r.notices) for r in find_licenses(rows).collect()} == {
        0: ("MIT", []), 1: ("ISC", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


def test_whole_licences_are_known_however_their_lines_break(spark, tmp_path):
    """The holders are made up for this test."""
    known = known_licenses()
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "Unlicense"]
    whole = {name: max(known[name], key=len) for name in names}
    texts = [(name, text) for name, text in whole.items()]
    texts += [(name, f"Copyright 2020 Somebody\nAll rights reserved.\n\n{textwrap.fill(whole[name], 61)}") for name in ("BSD-3-Clause", "MPL-2.0", "Unlicense")]
    texts += [("MIT", textwrap.fill(MIT, width)) for width in range(40, 120)]
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.license for r in find_licenses(rows).collect()} == {i: name for i, (name, _) in enumerate(texts)}
    (tmp_path / "House-1.0.txt").write_text("Do as you like\nin this house.")
    rows = spark.createDataFrame([(1, "do as you like in this house"), (2, "")], "doc_id long, text string")
    assert {r.doc_id: r.license for r in find_licenses(rows, read_licenses(spark, str(tmp_path))).collect()} == {1: "House-1.0", 2: None}


def test_quality_scores_tell_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scores = queries.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    by_label = {r.quality: r.right for r in scores.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("right")).collect()}
    assert min(by_label.values()) > 0.85


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    """Texts made up for this test."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (2, f"{a} more"), (2, b), (3, c), (3, c), (3, c), (None, d), (None, d), (None, f"{d} more"), (4, b), (2, a), (5, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    of_d = [text for doc_id, text in kept if doc_id is None]
    assert len(of_d) == 1 and of_d[0].startswith(d)
    assert sorted((r for r in kept if r[0]), key=str) == sorted([(1, a), (2, b), (3, c), (5, ""), (5, None)], key=str)


def test_pipeline_stages_keep_document_columns(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    count = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, f"{data_dir}/odd").checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= count
        count = docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_dir}/odd").count() == count
