"""Exact copies against grouping in plain Python."""

import hashlib
from collections import defaultdict

from pricemart.llm.content_sort import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id bigint, text string, id string, head string"


def _lower(text):
    return (text or "").encode().lower()


def _rows():
    # Made-up texts: many copies of one, pairs that differ late, nulls, repeats.
    rows = [(i, "Copied Text" if i % 2 else "copied text", "x", None) for i in range(300)]
    rows += [(1000, "a" * 5000 + "b", "x", None), (1001, "a" * 5000 + "c", "x", None), (1002, "A" * 5000 + "B", None, None)]
    rows += [(1003, None, None, None), (1004, "", None, None), (1005, "É", None, None), (1006, "é", None, None)]
    return rows + [(7, "only once", "x", None), (7, "only once", "x", None), (None, "no id", None, None)]


def test_groups_match_plain_grouping(spark):
    rows = _rows()
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256(_lower(text)).hexdigest()].append(doc_id)
    assert len(found) == len(rows)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert not r.kept or r.id == r.keep_id
    assert sum(r.kept for r in found) == len(groups)


def test_survivors_keep_all_columns(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [_lower(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({_lower(r[1]) for r in _rows()})


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0 == drop_exact_duplicates(docs).count()
