"""Exact search against scoring and sorting everything."""

import math
import random

import pytest

from tallyframe.llm import vector_search
from tallyframe.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score long, query_id long"


def plain(queries, vectors, k, scale):
    def whole(rows):
        return [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]

    rows = set()
    for query, q in whole(queries):
        scores = sorted((-sum(x * y for x, y in zip(q, v)), i) for i, v in whole(vectors) if i != query)
        rows |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return rows


def made_up(n):
    """Random vectors with many copies, and some that take no part."""
    rng = random.Random(3)
    rows = [(i, [float(rng.randint(-8, 8)) / 8 for _ in range(3)]) for i in range(n)]
    rows += [(i, [1.0, 0.5, 0.25]) for i in range(n, n + 30)]
    return [*rows, (1000, None), (1001, [1.0, None, 2.0]), (1002, [math.nan, 0.0, 0.0]), (1003, [math.inf, 0.0, 0.0]), (1004, []), (1005, [2.0]), (None, [9.0, 9.0, 9.0])]


@pytest.mark.parametrize(("scale", "k", "queries", "bins"), [(256, 5, 4096, 512), (1 << 20, 3, 8, 4), (1 << 27, 7, 4096, 512)])
def test_search_finds_what_sorting_finds(spark, monkeypatch, scale, k, queries, bins):
    monkeypatch.setattr(vector_search, "QUERIES", queries)
    monkeypatch.setattr(vector_search, "BINS", bins)
    rows = made_up(150)
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA).repartition(5)
    asked = [r for r in rows if r[0] is not None and r[0] % 10 == 0]
    found = nearest_vectors(table.where("vec_id % 10 = 0"), table, k, scale).collect()
    assert {tuple(r) for r in found} == plain(asked, rows, k, scale)
    assert len(found) == len(plain(asked, rows, k, scale))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [3.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(table, table, scale=1).orderBy("query_id").collect()] == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert nearest_vectors(table.limit(0), table).count() == nearest_vectors(table, table.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_refused(spark):
    table = spark.createDataFrame([(1, [1e12]), (2, [1e12])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="64 bits"):
        nearest_vectors(table, table)
