"""Near-duplicate groups against comparing every pair in plain Python."""

import random

import pytest

from pricemart.llm import near_duplicates as near

SCHEMA = "doc_id bigint, text string, id string, key string"


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 0))} or ({tuple(words)} if words else set())


def _expected(rows, size, percent):
    sets = [_shingles(r[1], size) for r in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[root(i)] = min(r[0], least.get(root(i), r[0]))
    return sorted((str(r[0]), len(sets[i]), str(least.get(root(i)))) for i, r in enumerate(rows))


def _rows():
    # Made-up documents: edited copies of a few texts, chains of edits, odd rows.
    dice = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    rows, doc = [], 0
    for _ in range(12):
        text = [dice.choice(words) for _ in range(dice.randrange(4, 200))]
        for _ in range(dice.randrange(1, 25)):
            rows.append((doc, " ".join(text) if doc % 3 else " ".join(text).upper(), "x", None))
            doc += 1
            text = list(text)
            for _ in range(dice.randrange(0, 4)):
                text[dice.randrange(len(text))] = dice.choice(words)
    rows += [(900, None, None, None), (901, "", None, None), (902, " \n", None, None), (903, "one", None, None), (904, "ONE", None, None)]
    rows += [(905, "two words", None, None), (None, "one", None, None), (None, "nobody else", None, None)]
    return rows + [(906, "same row twice", None, None)] * 2 + [(907, "long " * 30_000, None, None)]


@pytest.mark.parametrize(("size", "percent", "chunk"), [(3, 85, 1024), (5, 80, 1024), (3, 85, 4)])
def test_groups_match_all_pairs(spark, monkeypatch, size, percent, chunk):
    monkeypatch.setattr(near, "CHUNK_DOCUMENTS", chunk)
    rows = _rows()
    found = near.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), size, percent).collect()
    assert sorted((str(r.id), r.n_shingles, str(r.component_id)) for r in found) == _expected(rows, size, percent)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([r for r in _rows() if r[0] is not None and r[0] < 906], SCHEMA)
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in near.near_duplicates(docs).collect()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_rows_that_share_an_id_or_have_none_are_told_apart(spark):
    # Made-up texts: a near copy has the id of a text of its own, and two near copies have no id.
    text, other = (" ".join(f"{w}{i}" for i in range(100)) for w in "ab")
    rows = [(1, text), (2, text + " end"), (2, "a text of its own"), (None, other), (None, other + " end"), (3, ""), (None, None), (4, None)]
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in near.drop_near_duplicates(docs).collect()]
    assert len([r for r in kept if r in rows[3:5]]) == 1
    assert sorted(map(str, (r for r in kept if r not in rows[3:5]))) == sorted(map(str, [rows[0], rows[2], *rows[5:]]))


def test_empty_table(spark):
    assert near.drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_signature_values_estimate_similarity():
    import numpy as np

    dice = np.random.default_rng(2)
    shared, a, b = (dice.integers(0, 1 << 63, n, dtype="uint64") for n in (600, 200, 200))
    rows = near.signatures([np.union1d(shared, a), np.union1d(shared, b)], m=2000)
    assert abs((rows[0] == rows[1]).mean() - 0.6) < 0.05
