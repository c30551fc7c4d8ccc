"""Held-out accuracy of the compression classifier, and odd texts."""

import random

from pricemart.llm.compression_quality import fit_compression_model, score_quality


def _texts(n, seed):
    # Made-up prose, and the same words broken up by signs.
    dice, words = random.Random(seed), ["river", "stone", "under", "bright", "table", "walks", "seven", "often", "cloud", "paper"]
    for i in range(n):
        chosen = [dice.choice(words) + dice.choice(["", "s", "ed", "ing"]) for _ in range(dice.randrange(20, 90))]
        good = i % 4 > 0
        yield i + seed * 100_000, " ".join(chosen) if good else "".join(w.upper() + "$$ " for w in chosen), int(good)


def test_held_out_accuracy(spark):
    train = spark.createDataFrame(list(_texts(400, 1)), "doc_id bigint, text string, good int")
    test = list(_texts(200, 2))
    model = fit_compression_model(train)
    scores = {r.id: r.score for r in score_quality(spark.createDataFrame(test, train.schema), model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(good) for i, _, good in test) >= 195


def test_odd_texts_and_single_label(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "long " * 50_000), (3, "é")], "doc_id bigint, text string")
    only_good = fit_compression_model(spark.createDataFrame([("a text", 1), (None, 0), ("b", None)], "text string, good int"))
    scores = [r.score for r in score_quality(odd, only_good).collect()]
    assert len(scores) == 4 and len(set(scores)) == 1 and 0.5 < scores[0] < 1
    assert score_quality(odd.limit(0), only_good).count() == 0
