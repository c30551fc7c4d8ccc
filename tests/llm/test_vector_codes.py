"""Vector codes against k-means that compares every part with every entry."""

import math
import random

import numpy as np
import pytest

from pricemart.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<double>, label int, v string, codes string"


def _expected(rows, parts, entries, rounds):
    rows = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    cut = lambda v, p: v[p * len(v) // parts : (p + 1) * len(v) // parts]
    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for left in reversed(range(rounds + 1)):
        codes = [[min(range(len(b)), key=lambda e: (distance(cut(v, p), b[e]), e)) for p, b in enumerate(books)] for _, v in rows]
        if left:
            for p, book in enumerate(books):
                for e in range(len(book)):
                    own = [cut(v, p) for (_, v), c in zip(rows, codes, strict=True) if c[p] == e]
                    if own:
                        book[e] = [sum(xs) // len(own) for xs in zip(*own, strict=True)]
    found = [(i, bytes(c), sum(distance(cut(v, p), books[p][e]) for p, e in enumerate(c))) for (i, v), c in zip(rows, codes, strict=True)]
    return sorted(found, key=str), books


@pytest.mark.parametrize("entries", [9, 256])
def test_matches_comparing_everything(spark, entries):
    dice = random.Random(entries)
    centres = [[dice.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [x + dice.gauss(0, 0.1) for x in dice.choice(centres)], i % 3, None, None) for i in range(400)]
    rows += [(i, [0.25] * 8, None, "x", None) for i in range(400, 460)]  # one common vector
    rows += [(7, [0.5, -0.5] * 4, 1, None, None)] * 2 + [(None, [0.125] * 8, 1, None, None)]
    odd = [(900, None), (901, []), (902, [None] * 8), (903, [math.nan] * 8), (904, [math.inf] * 8)]
    rows += [(i, v, 1, None, None) for i, v in odd]
    table = spark.createDataFrame(rows, SCHEMA)
    found, books = vector_codes.fit_codes(table.repartition(3), entries=entries, carry=("vec_id", "v"))
    expected, expected_books = _expected(rows, 4, entries, 4)
    assert sorted(((r["row"]["vec_id"], bytes(r.codes), r.error) for r in found.collect()), key=str) == expected
    assert books.tolist() == expected_books


def test_search_from_a_ball_finds_the_nearest_entry():
    dice = np.random.default_rng(4)
    for width, spread in ((1, 5), (2, 30), (16, 400)):
        entries = dice.integers(-spread, spread, (60, width))
        x = dice.integers(-spread, spread, (3000, width))
        expected = vector_codes.nearest(x, entries)
        assert (vector_codes.nearest_from(x, dice.integers(0, 60, 3000), entries) == expected).all()
        assert (vector_codes.nearest_from(x, expected, entries) == expected).all()


def test_other_lengths_and_empty_table(spark):
    rows = [(1, [0.5] * 4, 0, None, None), (2, [0.5] * 8, 0, None, None), (3, [0.5] * 6, 0, None, None)]
    found, books = vector_codes.fit_codes(spark.createDataFrame(rows, SCHEMA))
    assert [(r["row"]["vec_id"], r.error) for r in found.collect()] == [(1, 0)] and books.shape == (4, 1, 1)
    found, books = vector_codes.fit_codes(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 == books.size


def test_too_large_numbers_are_refused(spark):
    with pytest.raises(Exception, match="vector component"):
        vector_codes.fit_codes(spark.createDataFrame([(1, [1e9] * 4, 0, None, None)], SCHEMA))
