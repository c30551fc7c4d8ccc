"""Queries over whole tables against what their columns promise."""

import hashlib
import re
import zlib
from collections import defaultdict

from pricemart.llm import queries


def test_manifest_tells_which_documents_lost_line_breaks(spark, sf_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = queries.manifest_proofs(spark, sf_small).collect()
    assert len(found) == len(texts) and len({r.root for r in found}) == 1
    damaged = {i for i, text in texts.items() if zlib.crc32(str(i).encode()) % 2 == 0 and "\n" in (text or "")}
    assert damaged and {r.doc_id for r in found if not r.verified} == damaged
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_vector_errors_add_up_by_label(spark, sf_small):
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()}
    found = queries.coded_vectors(spark, sf_small).collect()
    totals = defaultdict(int)
    for r in found:
        totals[labels[r.vec_id]] += r.error
    assert len(found) == len(labels) and len({r.codebooks_sha256 for r in found}) == 1
    assert all(r.label_error == totals[labels[r.vec_id]] and re.fullmatch("[0-9a-f]{8}", r.code) for r in found)


def test_secret_digests_follow_from_the_spans(spark, sf_medium):
    found = queries.secrets_found(spark, sf_medium).collect()
    assert any(r.n_assign for r in found)
    for r in found:
        spans = [s for s in r.spans.split(",") if s]
        fixed = [s for s in spans if not s.startswith("literal:")]
        assert r.base_sha256 == hashlib.sha256(",".join(fixed).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in fixed) for k in ("assign:", "access:", "hex:"))
