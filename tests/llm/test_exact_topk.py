"""Top-k against scoring every pair in plain Python."""

import math
import random

import pytest

from pricemart.llm import exact_topk as search


def _expected(rows, queries, k):
    ints = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries:
        if q in ints:
            best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:k]
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("blocks", [(8192, 512), (37, 5)])
def test_matches_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(search, "CANDIDATE_ROWS", blocks[0])
    monkeypatch.setattr(search, "QUERY_ROWS", blocks[1])
    dice = random.Random(3)
    rows = [(i, [dice.uniform(-1, 1) for _ in range(6)]) for i in range(200)]
    rows += [(i, [0.5] * 6) for i in range(200, 260)]  # ties
    rows += [(300, None), (310, [None] * 6), (320, [math.nan] * 6), (330, [math.inf] * 6), (340, []), (350, [900.0, -3.5])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = search.exact_topk(vectors, vectors.where("vec_id % 10 = 0"), k=7)
    assert {tuple(r) for r in found.collect()} == _expected(rows, range(0, 400, 10), 7)


def test_fewer_candidates_than_k_and_empty(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [-3.0]), (3, [0.0])], "vec_id bigint, embedding array<float>")
    found = {tuple(r) for r in search.exact_topk(vectors, vectors, k=10).collect()}
    assert found == _expected([(1, [1.0]), (2, [-3.0]), (3, [0.0])], [1, 2, 3], 10)
    assert search.exact_topk(vectors, vectors.limit(0)).count() == 0
