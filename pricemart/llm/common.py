"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.tables import stored as stored


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Pure ASCII texts take Spark's fast path."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(folded)


def id_fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document for held-out checks: crc32 of its id as text, modulo `folds`."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


#: Bits of the map that `maybe_among` hands to every executor: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def maybe_among(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows whose 64-bit hash `key` is in the same column of `keys`, and a
    few others: about one in ten when there are 7 million keys.

    It goes before a join that would otherwise shuffle every row to find the
    few that match; an inner one, as Spark moves semi-joins before the filter.
    The map's size is fixed, so it can always be broadcast."""
    slot = F.pmod(F.col(key), F.lit(FILTER_BITS)) + 1
    bucket, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    maps = keys.select(bucket.alias("__bucket"), place.alias("__place")).groupBy("__bucket").agg(F.bitmap_construct_agg("__place").alias("__map"))
    byte = F.substring("__map", F.floor(place / 8).cast("int") + 1, F.lit(1))
    held = F.getbit(F.ascii(F.decode(byte, "ISO-8859-1")), (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(maps), (bucket == F.col("__bucket")) & held).select(*[rows[c] for c in rows.columns])


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that `column` (string or binary) holds about
    `max_bytes` in each piece; one longer text is a piece of its own."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)


def shared_in_worker(name: str, key: object, build: Callable[[], Any]) -> Any:
    """What `build` makes, kept under `name` for all later tasks of this Python
    worker as long as `key` is the same.

    It hangs on the worker's own list of modules: functions travel with the job,
    so anything that belongs to them is made anew for every task."""
    import sys
    import types

    held = sys.modules.setdefault("_shared_in_worker", types.ModuleType("_shared_in_worker")).__dict__
    if name not in held or held[name][0] != key:
        held[name] = key, build()
    return held[name][1]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
