"""Source targets against step-by-step resharing, and what the mix takes."""

import re
from collections import defaultdict

import pytest

from pricemart.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id bigint, text string, source string, size string"


def _targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] >= most * sizes[s]}
        target |= {s: most * sizes[s] if s in full else level * weight[s] for s in free}
        if not full:
            break
        left -= sum(target[s] for s in full)
        free -= full
    return target


def _rows():
    # Made-up documents of 0 to 60 words; one source holds a third of all.
    rows = [(i, "word " * (i * 7 % 61), f"s{i % 9}" if i % 3 else "big", "x") for i in range(3000)]
    return rows + [(5000, None, "big", None), (5001, "a b", None, None), (5001, "a b", None, None), (None, "c d e", "é", None)]


def test_targets_and_copies(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_sources(docs.repartition(7), carry=("doc_id", "source")).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
    expected, taken = _targets(sizes), defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.row.source]
        assert r.target == pytest.approx(expected[r.row.source])
        assert 0 <= r.copies <= 2
        taken[r.row.source] += r.copies * r["size"]
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 120
    again = mix_sources(docs.repartition(3), carry=("doc_id", "source")).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_mixed_documents_repeat_rows(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in mix_sources(docs, carry=("doc_id",)).collect())


def test_empty_and_wordless_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), carry=("doc_id",)).count() == 0
    row = mix_sources(spark.createDataFrame([(1, None, "a", None)], SCHEMA), carry=("doc_id",)).first()
    assert (row.target, row.copies) == (0.0, 0)
