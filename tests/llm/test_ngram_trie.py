"""Language-model scores against a plain bigram model, and the coded levels."""

import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricemart.llm import ngram_trie as lm

SCHEMA = "doc_id bigint, text string, block string, held boolean"


def test_elias_fano_finds_successors():
    dice = np.random.default_rng(1)
    for high in (50, 10**6, 10**12):
        values = np.sort(dice.integers(0, high, 3000, dtype="uint64"))
        coded = lm.EliasFano(values)
        wanted = dice.integers(0, high + high // 4, 5000, dtype="uint64")
        at, found = coded.successor(wanted)
        assert (at == np.searchsorted(values, wanted)).all()
        assert (found == np.isin(wanted, values)).all()
        assert (coded.at(np.arange(3000)) == values).all()


def _expected(rows):
    texts = [((t or "").lower().split() + [None], bool(held)) for _, t, _, held in rows]
    one, two = Counter(), defaultdict(Counter)
    for words, held in texts:
        if not held:
            one.update(words)
            for a, b in zip([None, *words], words):
                two[a][b] += 1
    n, v, once = sum(one.values()), len(one), sum(c == 1 for c in one.values())
    unseen = (once + 0.5) / (n + 1)
    for words, held in texts:
        base = sum(log10((one[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        score = 0.0
        for a, b in zip([None, *words], words):
            single = (1 - unseen) * one[b] / n if one[b] else unseen
            seen, total = two.get(a, {}), 0
            total = sum(seen.values()) + len(seen)
            own = {w: c / total for w, c in seen.items()}
            score += log10(own.get(b, 0) + (1 - sum(own.values())) * single)
        yield held, len(words), sum(one[w] > 0 for w in words), n, base, score


@pytest.mark.parametrize("size", [12 << 20, 300])
def test_scores_match_plain_model(spark, monkeypatch, size):
    monkeypatch.setattr(lm, "BLOCK_BYTES", size)
    monkeypatch.setattr(lm, "SHARD_TOKENS", 500)
    dice = random.Random(4)
    words = ["the", "Of", "river", "stone", "runs", "é", "x1"] + [f"rare{i}" for i in range(60)]
    rows = [(i, " ".join(dice.choice(words[: dice.choice([7, 67])]) for _ in range(dice.randrange(0, 30))), "x", i % 5 == 1) for i in range(150)]
    rows += [(200, None, None, False), (201, "", None, True), (202, "unheard of", None, True), (202, "unheard of", None, True)]
    found = lm.score_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("held")).collect()
    assert len(found) == len(rows)
    expected = {r[0]: e for r, e in zip(rows, _expected(rows), strict=True)}
    for r in found:
        held, n, known, train, base, score = expected[r.id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, n, known, train)
        assert r.base_score == pytest.approx(base)
        assert abs(r.score - score) <= lm.STEP * n  # probabilities are stored in steps


def test_rare_words_after_very_frequent_ones_keep_their_probability():
    pairs = np.array([1 << 32 | 1, 1 << 32 | 2, 7 << 32 | 5], "uint64")
    own, rest = lm.Trie(pairs, np.array([10**12, 1, 3])).look_up(np.array([1 << 32 | 2, 1 << 32 | 9, 5 << 32 | 5, 7 << 32 | 5], "uint64"))
    assert lm.from_code(own) == pytest.approx([1e-12, 0, 0, 0.75], rel=0.01)
    assert lm.from_code(rest) == pytest.approx([2e-12, 2e-12, 1, 0.25], rel=0.01)


def test_phrase_seen_once_in_training_counts(spark):
    rows = [(1, "red kites circle above quiet hills", None, False), (2, "red kites circle above quiet hills", None, True), (3, "hills quiet above circle kites red", None, True)]
    found = {r.id: r.score for r in lm.score_documents(spark.createDataFrame(rows, SCHEMA), F.col("held")).collect()}
    assert found[2] > found[3] + 3


def test_empty_table_and_no_training(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert lm.score_documents(empty, F.col("held")).count() == 0
    (row,) = lm.score_documents(spark.createDataFrame([(1, "a b", None, None)], SCHEMA), F.col("held")).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
