"""Near-duplicate documents by SuperMinHash.

A document's word shingles are hashed, and every shingle draws one position
after the other of its own random permutation, with values that only grow; so
a long document's signature is complete after a step or two and the rest is
skipped. Signatures are cut into bands. Documents that share a band are
compared on their full shingle sets, and documents linked in this way,
directly or through others, form a group.

Texts with the same shingles are compared once. A band shared by very many
documents is dealt out in chunks, every two of which meet in one task, and a
task returns no more links than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.common import pieces, stored
from pricemart.llm.word_hashes import mix, word_hashes
from pricemart.operators.graph import linked_components

#: Values of a signature, and of a band. Two documents with a similarity of
#: 0.85 miss each other in all 24 bands once in a million pairs; with 0.8, once
#: in ten thousand.
SIGNATURE, BAND_ROWS = 120, 5

#: Documents of one band that are compared with another such chunk in a task.
CHUNK_DOCUMENTS = 1024


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct word shingles of each text as sorted 64-bit hashes.

    Words are those of `word_hashes`. A text with fewer than `size` words is
    one shingle of all of them; one without words has none."""
    words, counts = word_hashes(texts)
    whole = np.zeros(max(len(words) - size + 1, 0), "uint64")
    for i in range(size):
        whole = mix(whole + words[i : i + len(whole)])
    out, start = [], 0
    for n in counts.tolist():
        if n >= size:
            found = np.sort(whole[start : start + n - size + 1])
            found = found[np.append(True, found[1:] != found[:-1])]
        else:
            found = np.full(min(n, 1), n, "uint64")
            for word in words[start : start + n]:
                found = mix(found + word)
        out.append(found)
        start += n
    return out


def signatures(sets: list[np.ndarray], m: int = SIGNATURE) -> np.ndarray:
    """SuperMinHash signatures, a row for each set. The share of equal values
    of two rows estimates the sets' Jaccard similarity."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([*sets, np.empty(0, "uint64")])
    best = np.full(len(sets) * m, np.iinfo("uint64").max, "uint64")
    draws: list[np.ndarray] = []
    for step in range(m):
        if not len(values):
            break
        random = mix(values + np.uint64((step + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        draw = step + ((random >> np.uint64(48)) * np.uint64(m - step) >> np.uint64(16)).astype("int64")
        # Where the permutation's earlier exchanges have put this draw.
        place = draw.copy()
        for earlier in reversed(range(step)):
            place[place == draws[earlier]] = earlier
        np.minimum.at(best, owner * m + place, (random & np.uint64((1 << 48) - 1)) | np.uint64(step << 48))
        # Later values are larger: a signature without gaps above this step is final.
        open_sets = best.reshape(-1, m).max(1) >= np.uint64((step + 1) << 48)
        going = open_sets[owner]
        draws.append(draw)
        if not going.all():
            owner, values, draws = owner[going], values[going], [d[going] for d in draws]
    return best.reshape(-1, m)


def band_keys(signature: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key for each band of `rows` values; equal only for equal bands."""
    bands = signature.shape[1] // rows
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype="uint64"), (len(signature), bands)).copy()
    for i in range(rows):
        keys = mix(keys + signature[:, i : bands * rows : rows])
    return keys.view("int64")


def linked_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the least index it is linked to, directly or through other
    sets, where a link is a Jaccard similarity of at least `percent` / 100."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    new = np.append(True, values[1:] != values[:-1])
    shared = ~(new & np.append(new[1:], True))  # held by two sets at least
    owner, column = owner[shared], np.cumsum(new[shared]) - 1
    common = np.zeros((len(sets), len(sets)), "int64")
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        held = np.zeros((len(sets), int(column[b - 1]) - low + 1), "float32")
        held[owner[a:b], column[a:b] - low] = 1
        common += (held @ held.T).astype("int64")
    sizes = np.array([len(s) for s in sets])
    links = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    least = np.arange(len(sets))
    while True:
        reached = np.minimum(least, np.where(links, least, len(sets)).min(1))
        reached = reached[reached]
        if (reached == least).all():
            return least
        least = reached


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose sets of word shingles have a Jaccard
    similarity of at least `percent` / 100, directly or through others.

    Returns one row per input row: `id`, `n_shingles` and `component_id`, the
    smallest id of the group. Null and empty texts have no shingles and are
    alone. Rows with a null id belong to the group of their text, null if it
    has no other. Repeated rows are copies. An empty table gives no rows."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        # Signing takes some thirty times a piece's size in memory, in every worker at once.
        for batch in pieces(batches, "text", 1 << 20):
            sets = shingle_sets(batch.column("text"), shingle)
            same = pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())
            keys = band_keys(signatures(sets))
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), keys.shape[1]).cast(pa.list_(pa.int64()))
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, same, bands], ["id", "n_shingles", "same", "bands"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each group of a partition sorted by group."""
        group, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            least = linked_within(sets, percent)
            own = np.array(ids, "int64")
            found = least != np.arange(len(ids))
            return pa.RecordBatch.from_arrays([pa.array(own[found]), pa.array(own[least[found]])], ["a", "b"])

        for batch in pieces(batches, "text", 4 << 20):
            keys = zip(*[batch.column(c).to_pylist() for c in ("key", "chunks", "id")], shingle_sets(batch.column("text"), shingle), strict=True)
            for key, chunks, doc_id, found in keys:
                if (key, chunks) != group:
                    if len(ids) > 1:
                        yield links()
                    group, ids, sets = (key, chunks), [], []
                ids.append(doc_id)
                sets.append(found)
        if len(ids) > 1:
            yield links()

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    signed_rows = stored(rows.mapInArrow(signed, "id bigint, n_shingles bigint, same binary, bands array<bigint>"), "near-signatures")
    known = signed_rows.where("id IS NOT NULL AND same IS NOT NULL")
    # One document stands for all with the same shingles.
    first = known.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.first("bands").alias("bands"))
    first = stored(first, "near-distinct")
    banded = first.select(F.col("first").alias("id"), F.explode("bands").alias("key"))
    # Bands that hold the same documents as another are left to that one.
    buckets = banded.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("sum"), F.min("id").alias("least"))
    buckets = buckets.where("n > 1").groupBy("n", "sum", "least").agg(F.min("key").alias("key")).select("key", F.ceil(F.col("n") / CHUNK_DOCUMENTS).alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts"))
    others = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda other: F.struct(F.least(part, other).alias("i"), F.greatest(part, other).alias("j")))
    members = banded.join(buckets, "key").select("id", "key", F.explode(others).alias("chunks"))
    grouped = members.join(rows, "id").repartition("key", "chunks").sortWithinPartitions("key", "chunks", "id")
    links = grouped.select("key", F.to_json("chunks").alias("chunks"), "id", "text").mapInArrow(compared, "a bigint, b bigint")
    groups = linked_components(links)
    of_text = first.join(groups, first["first"] == groups["node"], "left").select("same", F.coalesce("component", "first").alias("component_id"))
    return signed_rows.join(of_text, "same", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs`, all columns, with one document of each group; see `near_duplicates`.

    The document with the smallest id stays, one without an id only if no other
    has one. Different texts that share an id are told apart; rows that repeat
    both stay or go together."""
    key = F.xxhash64(docs[id_column], docs[text_column])
    rows = docs.select(key.alias("key"), docs[id_column].alias("doc"), docs[text_column].alias("text"))
    found = near_duplicates(rows, shingle, percent, "key", "text").select(F.col("id").alias("key"), "component_id").distinct()
    members = stored(rows.select("key", "doc").distinct().join(found, "key"), "near-members")
    order = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "key")
    first = members.groupBy("component_id").agg(F.min(order).alias("first"))
    dropped = members.join(first, "component_id").where(order != F.col("first")).select("key", "doc")
    return docs.join(dropped, (key == dropped["key"]) & docs[id_column].eqNullSafe(dropped["doc"]), "left_anti")
