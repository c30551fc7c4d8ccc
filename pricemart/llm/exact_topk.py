"""Exact top-k search by inner product over all vectors.

The k-th best score of each query is located by histograms. Every round scores
all candidates, counts the scores of each query into bins of the range that
still holds its k-th value, and adds these counts up over the cluster; the
range shrinks by the number of bins until it is a single score. A last pass
keeps what reaches that score and breaks ties by the smaller id. Queries and
candidates meet block by block, so a task holds two blocks at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.common import stored

#: Candidates and queries in one block, about.
CANDIDATE_ROWS, QUERY_ROWS = 8192, 512
BINS = 2048


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(`id`, `v`): floor(scale * x) of every component, as whole numbers.
    Rows with a null id, and vectors that are null or hold a null or a
    non-finite number, are left out. Of rows that repeat an id, one stays."""
    v = F.transform(vector_column, lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
    rows = rows.select(F.col(id_column).cast("bigint").alias("id"), F.transform(v, lambda x: F.floor(x * scale)).alias("v"))
    return rows.groupBy("id").agg(F.min("v").alias("v"))


def _scores(row: dict[str, pa.Array]):
    """Scores of one pair of blocks, and which of them count."""
    import numpy as np

    def matrix(vectors, width):
        out = np.zeros((len(vectors), width), "int64")
        for i, v in enumerate(vectors):
            out[i, : len(v)] = v
        return out

    def unpack(column):
        rows = column.flatten()
        lists = rows.field("v")
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        same = len(sizes) and (sizes == sizes[0]).all()
        return rows, (flat.reshape(len(sizes), -1) if same else np.split(flat, np.cumsum(sizes)[:-1]))

    queries, q = unpack(row["queries"])
    others, c = unpack(row["candidates"])
    width = max(max(map(len, q)), max(map(len, c)))
    q, c = matrix(q, width), matrix(c, width)
    # Doubles are exact up to 2**53 and much faster to multiply.
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(width, 1) < 2**53
    scores = (q.astype("float64") @ c.astype("float64").T).astype("int64") if exact else q @ c.T
    ids, own = others.field("id").to_numpy(), queries.field("id").to_numpy()
    return queries, own, ids, scores, own[:, None] != ids[None, :]


def _histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per query and bin, from the top bin down to where this pair of
    blocks alone has as many scores as are still sought; lower bins can't hold
    the k-th value."""
    import numpy as np

    for batch in batches:
        for i in range(batch.num_rows):
            queries, own, _, scores, counts = _scores({k: batch.column(k).slice(i, 1) for k in ("queries", "candidates")})
            low, width, need = (queries.field(k).to_numpy()[:, None] for k in ("low", "width", "need"))
            bins = (scores - low) // width
            counts &= (bins >= 0) & (bins < BINS)
            flat = (np.arange(len(own))[:, None] * BINS + bins)[counts]
            table = np.bincount(flat, minlength=len(own) * BINS).reshape(len(own), BINS)
            above = table[:, ::-1].cumsum(1)[:, ::-1] - table
            q, b = np.nonzero((table > 0) & (above < need))
            yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(b.astype("int64")), pa.array(table[q, b].astype("int64"))], ["id", "bin", "n"])


def _reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What scores at least a query's k-th value; of those at that value, the
    smallest ids of this pair of blocks, as many as can still be needed."""
    import numpy as np

    for batch in batches:
        for i in range(batch.num_rows):
            queries, own, ids, scores, counts = _scores({k: batch.column(k).slice(i, 1) for k in ("queries", "candidates")})
            low, need = queries.field("low").to_numpy()[:, None], queries.field("need").to_numpy()[:, None]
            order = np.argsort(ids, kind="stable")
            ids, scores, counts = ids[order], scores[:, order], counts[:, order]
            level = (scores == low) & counts
            q, c = np.nonzero((scores > low) & counts | level & (level.cumsum(1) <= need))
            yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(ids[c]), pa.array(scores[q, c])], ["query_id", "vec_id", "score"])


def exact_topk(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """The k best-scoring rows of `vectors` for each row of `queries`.

    The score is the inner product of floor(scale * x). A vector with fewer
    components counts as having zeros for the rest. A query's own id is no
    candidate. Returns `query_id`, `rank` (from 1), `vec_id`, `score`: all
    candidates where there are fewer than k; ties go to the smaller id. See
    `integer_vectors` for nulls; an empty table on either side gives no rows."""
    candidates = stored(integer_vectors(vectors, id_column, vector_column, scale), "topk-vectors")
    asked = integer_vectors(queries, id_column, vector_column, scale)
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    n, bound = candidates.agg(F.count("*"), F.max(norm)).first()
    asked = stored(asked.withColumn("norm", norm), "topk-queries")
    n_asked, asked_bound = asked.agg(F.count("*"), F.max("norm")).first()
    if not n or not n_asked:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    reach = math.isqrt(int(bound)) * math.isqrt(int(asked_bound)) + math.isqrt(int(bound)) + math.isqrt(int(asked_bound)) + 2
    blocks, query_blocks = -(-n // CANDIDATE_ROWS), -(-n_asked // QUERY_ROWS)

    def packed(rows: DataFrame, own: str, of: int, other: str, others: int, name: str, *columns: str) -> DataFrame:
        """Rows in blocks, each block once for every block of the other side."""
        block = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(of)).alias(own)).agg(F.collect_list(F.struct("id", "v", *columns)).alias(name))
        return block.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))

    held = packed(candidates, "c", blocks, "q", query_blocks, "candidates")

    def pairs(state: DataFrame) -> DataFrame:
        return held.join(packed(state, "q", query_blocks, "c", blocks, "queries", "low", "width", "need"), ["q", "c"]).select("queries", "candidates")

    rounds = 1
    while BINS**rounds < 2 * reach + 1:
        rounds += 1
    whole = lambda x: F.lit(x).cast("bigint")
    state = asked.select("id", "v", whole(-reach).alias("low"), whole(BINS ** (rounds - 1)).alias("width"), whole(k).alias("need"))
    from_top = Window.partitionBy("id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    for left in reversed(range(rounds)):
        counts = pairs(state).mapInArrow(_histogram, "id bigint, bin bigint, n bigint").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        counts = counts.withColumn("above", F.coalesce(F.sum("n").over(from_top), whole(0)))
        # A query with fewer than k candidates finds no bin and keeps the lowest bound.
        found = state.select("id", "need").join(counts, "id").where("above < need AND above + n >= need").select("id", "bin", "above")
        state = stored(
            state.join(found, "id", "left").select(
                "id",
                "v",
                (F.col("low") + F.coalesce(F.col("bin"), whole(0)) * F.col("width")).alias("low"),
                whole(BINS ** max(left - 1, 0)).alias("width"),
                (F.col("need") - F.coalesce(F.col("above"), whole(0))).alias("need"),
            ),
            "topk-bounds",
        )
    best = pairs(state).mapInArrow(_reaching, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
