"""Compact codes for vectors: each part of a vector becomes the index of its
nearest codebook entry, and the codebooks are fitted by ball k-means.

The parts assigned to an entry form a ball around it. A part can only move to an
entry that is at most twice as far from its own entry as the part itself, so a
ball's radius tells which entries are its neighbours. Parts nearer to their
entry than half the way to the closest neighbour are in the ball's stable core
and skip the search. The others lie in rings around it, each with the few nearest
neighbours that can still win, and only those are compared.

Each task adds up its own parts by entry, so a round sends fixed-size sums and
no vectors, however many vectors share an entry.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricemart.llm.common import stored

#: Vectors compared at a time. Larger groups give fuller balls.
GROUP_ROWS = 40_000

#: Scaled components must be below this for exact whole-number distances.
LIMIT = 1 << 24


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two whole-number arrays, exactly."""
    reach = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles are exact up to 2**53 and much faster to multiply.
    kind = "float64" if 4 * x.shape[1] * int(reach) ** 2 < 1 << 53 else "int64"
    x, entries = x.astype(kind), entries.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)[None, :]).astype("int64")


def nearest(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Each row's nearest entry among all, the lower index of equally near ones."""
    return np.concatenate([distances(x[i : i + 4096], entries).argmin(1) for i in range(0, len(x), 4096)])


def nearest_from(x: np.ndarray, own: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """As `nearest`, from the entries `own` that the rows had before."""
    between = distances(entries, entries)
    by_distance = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, by_distance, 1)
    radius = ((x - entries[own]) ** 2).sum(1)
    members = np.argsort(own, kind="stable")
    balls, starts = np.unique(own[members], return_index=True)
    found = own.copy()
    for ball, rows in zip(balls, np.split(members, starts[1:]), strict=True):
        # The squared distance to a winning neighbour is at most four times the squared radius.
        ring = np.searchsorted(between[ball], 4 * radius[rows], side="right")
        inner = 1  # the entry itself: rows with no other entry in reach are the stable core
        while (outside := ring > inner).any():
            outer = min(4 * inner, len(entries))
            here = rows[outside & (ring <= outer)]
            candidates = np.sort(by_distance[ball, :outer])
            if len(here):
                found[here] = candidates[distances(x[here], entries[candidates]).argmin(1)]
            inner = outer
    return found


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= GROUP_ROWS:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _assigner(codebooks: np.ndarray) -> Callable:
    """Gives every vector its codes and squared error, and adds one row with the
    task's sums and counts by part and entry."""
    parts, entries, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), "int64")
        layout = None
        for batch in _grouped(b for b in batches if b.num_rows):
            layout = batch.schema
            x = batch.column("v").flatten().to_numpy().astype("int64").reshape(-1, parts, width)
            if batch.column("codes").null_count:
                codes = np.stack([nearest(x[:, p], codebooks[p]) for p in range(parts)], 1)
            else:
                before = np.frombuffer(b"".join(batch.column("codes").to_pylist()), "uint8").reshape(-1, parts).astype("int64")
                codes = np.stack([nearest_from(x[:, p], before[:, p], codebooks[p]) for p in range(parts)], 1)
            error = np.zeros(len(x), "int64")
            for p in range(parts):
                error += ((x[:, p] - codebooks[p][codes[:, p]]) ** 2).sum(1)
                order = np.argsort(codes[:, p], kind="stable")
                used, starts = np.unique(codes[order, p], return_index=True)
                sums[p, used, :width] += np.add.reduceat(x[order, p], starts)
                sums[p, used, width] += np.diff(np.append(starts, len(x)))
            packed = pa.array([c.tobytes() for c in codes.astype("uint8")], pa.binary())
            nothing = pa.nulls(len(x), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("v"), packed, pa.array(error), nothing], ["row", "v", "codes", "error", "sums"])
        if layout:
            columns = [pa.nulls(1, layout.field(c).type) for c in ("row", "v")] + [pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([sums.ravel()], pa.list_(pa.int64()))], ["row", "v", "codes", "error", "sums"])

    return assign


def whole_vectors(vectors: DataFrame, vector_column: str, parts: int, scale: int, *columns: Column) -> DataFrame:
    """`columns` and `v`, floor(scale * x) of every component, of the vectors that
    can be cut into equal parts and hold only finite numbers."""
    v = F.transform(vector_column, lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    known = vectors.where(F.col(vector_column).isNotNull() & finite & (F.size(vector_column) > 0) & (F.size(vector_column) % parts == 0))
    too_large = F.raise_error(F.lit(f"a vector component times {scale} is {LIMIT} or more"))
    whole = lambda x: F.when(F.abs(x * scale) < LIMIT, F.floor(x * scale)).otherwise(too_large).cast("int")
    return known.select(*columns, F.transform(v, whole).alias("v"))


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def fit_codes(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    carry: Sequence[str] = ("vec_id",),
) -> tuple[DataFrame, np.ndarray]:
    """Fit a codebook for each part position and code all vectors.

    A codebook starts as the parts of the `entries` (256 at most) first vectors by
    id, nulls last. Every round moves each entry to the floored mean of its parts;
    entries without parts stay. Returns the codebooks, as an array by part, entry
    and component, and one row per vector: `row` (a struct of the `carry`
    columns), `codes` (a byte for each part) and `error` (the squared distance to
    its entries, in units of 1 / `scale`).

    Left out are vectors that are null, hold a null or non-finite number, or are
    not as long as the first one, and lengths that `parts` doesn't divide.
    Repeated rows count each. An empty table gives no rows and no entries."""
    rows = whole_vectors(vectors, vector_column, parts, scale, F.col(id_column).alias("id"), F.struct(*carry).alias("row"))
    first = rows.select("id", "v").orderBy(F.col("id").asc_nulls_last(), "v")
    width = len((first.first() or [None, [0] * parts])[1])
    rows = rows.where(F.size("v") == width)
    start = first.where(F.size("v") == width).limit(min(entries, 256)).collect()
    codebooks = np.array([r.v for r in start], "int64").reshape(-1, parts, width // parts).transpose(1, 0, 2)
    kinds = {"row": rows.schema["row"].dataType, "v": rows.schema["v"].dataType, "codes": T.BinaryType(), "error": T.LongType(), "sums": T.ArrayType(T.LongType())}
    schema = T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])
    held = rows.select("row", "v", F.lit(None).cast("binary").alias("codes"))
    for _ in range(rounds):
        assigned = stored(held.mapInArrow(_assigner(codebooks), schema), "vector-codes")
        # As many sums as the codebooks have components, whatever the input.
        sums = assigned.where(F.col("sums").isNotNull()).select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
        flat = np.zeros(parts * codebooks.shape[1] * (width // parts + 1), "int64")
        for r in sums.collect():
            flat[r["at"]] = r["x"]
        total = flat.reshape(parts, -1, width // parts + 1)
        count = total[:, :, -1:]
        codebooks = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), codebooks)
        held = assigned.where(F.col("sums").isNull()).select("row", "v", "codes")
    coded = stored(held.mapInArrow(_assigner(codebooks), schema).where(F.col("sums").isNull()).select("row", "codes", "error"), "vector-codes")
    return coded, codebooks
