"""Manifests against trees built in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricemart.llm import merkle_manifest as merkle

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, at int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _climb(nodes):
    """The root of a list of digests, and every node's siblings, level by level."""
    siblings, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, at in enumerate(own):
            run = runs[at // 3]
            siblings[leaf] += run[: at % 3] + run[at % 3 + 1 :]
        nodes, own = [_hash(*run) for run in runs], [at // 3 for at in own]
    return nodes[0], siblings


def _expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: sorted(((r[0] is not None, r[0] or 0, _leaf(r)) for r in groups[s])) for s in order}
    trees = {s: _climb([leaf for *_, leaf in leaves[s]]) for s in order}
    root, above = _climb([trees[s][0] for s in order])
    out = []
    for s, beside in zip(order, above, strict=True):
        subroot, siblings = trees[s]
        for (known, doc_id, leaf), own in zip(leaves[s], siblings, strict=True):
            out.append((doc_id if known else None, leaf, subroot, root, _hash(*own, *beside)))
    return sorted(out, key=str)


def _rows():
    # Made-up rows: a source of several blocks, sizes around powers of three, odd values.
    dice = random.Random(5)
    sizes = {"big": 800, "A": 1, "b": 3, "é": 4, "z": 9, None: 10, "": 28, "three blocks": 486, "one more": 244}
    rows, next_id = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            next_id += dice.randint(1, 9)
            rows.append((next_id, source, dice.choice(["en", None]), dice.choice([None, 7]), dice.choice(["", None, "a\nb", "ü" * 40]), "x", 1))
    rows += [(5_000_000, "b", "en", 1, "text " * 20_000, None, None), (None, "b", None, None, None, None, None)]
    return rows + [rows[3], rows[3], (rows[3][0], *rows[4][1:])]


@pytest.mark.parametrize("parts", [1, 7])
def test_matches_plain_trees(spark, parts):
    rows = _rows()
    random.Random(parts).shuffle(rows)
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(parts))
    digest = merkle.proof_digest(F.col("proof"))
    found = found.select("row.doc_id", "leaf", "subroot", "root", digest, merkle.fold(F.col("leaf"), F.col("proof")).alias("again")).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == _expected(rows)
    assert all(r.again == r.root for r in found)


def test_changed_rows_lead_to_another_root(spark):
    rows = [(i, f"s{i % 4}", "en", 3, f"line\n{i}", None, None) for i in range(50)]
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.when(F.col("doc_id") % 7 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    changed = merkle.row_digest(*columns, text).alias("now")
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), carry=("doc_id", changed))
    for r in found.select("row.doc_id", (merkle.fold(F.col("row.now"), F.col("proof")) == F.col("root")).alias("same")).collect():
        assert r.same == (r.doc_id % 7 != 0)


def test_single_row_and_empty_table(spark):
    row = (1, None, None, None, None, None, None)
    (only,) = merkle.manifest(spark.createDataFrame([row], SCHEMA)).collect()
    assert only.leaf == only.subroot == only.root == _leaf(row) and only.proof == []
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
