"""Exact deduplication by sorting the contents.

Rows are dealt out over a sampled range partitioning of their normalised text
and sorted within each partition, so equal texts lie next to each other and
one pass compares each text with its neighbour in full. The partitioning also
orders by id, so a text with very many copies spreads over several partitions;
the few runs that touch a partition's ends are joined up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricemart.llm.common import ascii_lower, stored

RUN_SCHEMA = "id bigint, nth bigint, run_id bigint, run_size bigint, edge boolean, part int, text_sha256 string"

#: Leading characters of the text in the range key. They only decide the
#: order; equality is decided on whole texts.
KEY_CHARS = 32


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal texts in one sorted partition: every row's place in its
    run, the run's first id and size, and whether the run touches an end of
    the partition. Holds one text and the ids of the run at hand."""
    import hashlib

    import numpy as np
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    schema = pa.schema(
        [("id", pa.int64()), ("nth", pa.int64()), ("run_id", pa.int64()), ("run_size", pa.int64())]
        + [("edge", pa.bool_()), ("part", pa.int32()), ("text_sha256", pa.string())]
    )
    done: list[tuple[list, bytes, bool]] = []

    def rows() -> pa.RecordBatch:
        sizes = np.array([len(ids) for ids, _, _ in done])
        starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
        flat = pa.array([i for ids, _, _ in done for i in ids], pa.int64())
        shas = pa.array([hashlib.sha256(text).hexdigest() for _, text, _ in done])
        run = np.repeat(np.arange(len(done)), sizes)
        columns = [flat, np.arange(len(run)) - starts, flat.take(pa.array(starts)), np.repeat(sizes, sizes)]
        columns += [np.array([edge for _, _, edge in done])[run], np.full(len(run), part, "int32"), shas.take(pa.array(run))]
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    ids: list = []
    last, first, held = b"", True, 0
    for batch in batches:
        for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("content").to_pylist(), strict=True):
            text = text.lower()
            if ids and text != last:
                done.append((ids, last, first))
                ids, first, held = [], False, held + len(last)
            last = text
            ids.append(doc_id)
        if held > 4 << 20:
            yield rows()
            held = 0
    if ids:
        done.append((ids, last, True))
        yield rows()


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose texts are identical after lower-casing A-Z.

    Returns one row per input row: `id`, `keep_id` (the largest id of the
    group), `group_size`, `kept` and `text_sha256`. A null text counts as
    empty. Null ids sort behind all others; rows that repeat an id and a text
    count as copies, of which one is kept. An empty table gives no rows."""
    content = F.coalesce(F.col(text_column), F.lit(""))
    folded = ascii_lower(content)
    order = [F.substring(folded, 1, KEY_CHARS), F.xxhash64(folded), F.col(id_column).desc_nulls_last()]
    keyed = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        content.cast("binary").alias("content"),
        order[0].alias("head"),
        order[1].alias("hash"),
    )
    by_range = keyed.repartitionByRange("head", "hash", F.col("id").desc_nulls_last())
    # The hash decides between texts with one beginning; the text itself
    # between texts with one hash.
    in_order = by_range.sortWithinPartitions("head", "hash", ascii_lower(F.col("content").cast("string")), F.col("id").desc_nulls_last())
    runs = stored(in_order.select("id", "content").mapInArrow(_runs, RUN_SCHEMA), "content-sort")
    # Two runs of each partition at most, so this table is small whatever the input.
    joined = (
        runs.where(F.col("edge") & (F.col("nth") == 0))
        .groupBy("text_sha256")
        .agg(F.max("run_id").alias("all_id"), F.sum("run_size").alias("all_size"), F.min("part").alias("first_part"))
        .withColumn("edge", F.lit(True))
    )
    return runs.join(F.broadcast(joined), ["text_sha256", "edge"], "left").select(
        "id",
        F.coalesce("all_id", "run_id").alias("keep_id"),
        F.coalesce("all_size", "run_size").alias("group_size"),
        ((F.col("nth") == 0) & (F.col("part") == F.coalesce("first_part", "part"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of `docs`, all columns, without exact copies; see `exact_duplicates`."""
    keep = exact_duplicates(docs, id_column, text_column).where("kept").select(F.struct("id", "text_sha256").alias("key"))
    text = ascii_lower(F.coalesce(F.col(text_column), F.lit("")))
    rows = docs.select(
        F.struct(F.col(id_column).cast("bigint").alias("id"), F.sha2(text, 256).alias("text_sha256")).alias("key"),
        F.struct("*").alias("row"),
    )
    # Rows that repeat both id and text have one survivor between them.
    return rows.join(keep, rows["key"].eqNullSafe(keep["key"]), "left_semi").dropDuplicates(["key"]).select("row.*")
