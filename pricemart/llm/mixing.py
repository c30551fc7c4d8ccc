"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, the source's
target divided by its size. Along an order of the source's documents these
expectations add up, a random offset is added once, and a document is emitted
once for each whole number that its stretch crosses. Ordering by size first
keeps the words taken close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.llm.common import stored

#: Documents numbered together in one task, about.
CELL_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target size of each source: (`source`, `source_size`) -> + `target`.

    Sources in code-point order, null last, take the weights in turn. Together
    they get `share` times the size of all; no target exceeds `most` times its
    source, and what is cut off goes to the others by weight. Sources are
    sorted by the level at which they fill up, so that one pass of running
    sums finds which do. There are as many rows as sources."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(float(most))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int")))
    by_level = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    filled = weighed.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= cap)
    # The first source that does not fill up sets the level of all that follow.
    final = F.min(F.when(~F.col("full"), F.struct(cap / F.col("weight"), F.col("level")))).over(Window.partitionBy())["level"]
    return filled.select("source", "source_size", F.when(F.col("full"), cap).otherwise(F.least(cap, final * F.col("weight"))).alias("target"))


def mix_sources(
    docs: DataFrame,
    carry: tuple[str, ...],
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each row of `docs`.

    Returns one row per input row: `row` (a struct of the columns in `carry`),
    `size` (words), `source_size` and `target` (of its source) and `copies`
    (0 up to `most`, rounded up). Null and empty texts have size 0, so their
    copies add no words. Repeated rows are documents of their own. The same
    rows give the same mix, however they are partitioned."""
    text = F.col(text_column)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
        F.col(source_column).alias("source"),
        word_count(text).alias("size"),
        F.xxhash64(id_column, F.lit(seed)).alias("dice"),
        F.xxhash64(text_column).alias("tie"),
    )
    if text_column not in carry:
        rows = stored(rows, "mixing-sizes")
    # Classes of like size follow each other; within one, hashed cells share out the rows.
    total = rows.count()
    place = F.struct(
        F.col("source"),
        F.floor(F.log2(F.col("size") + F.lit(1.0)) * 4).alias("class"),
        F.pmod("dice", F.lit(-(-total // CELL_ROWS) or 1)).alias("cell"),
    )
    rows = rows.withColumn("place", place)
    cells = stored(rows.groupBy("place").agg(F.count("*").alias("n"), F.sum("size").alias("words")), "mixing-cells")
    targets = source_targets(cells.groupBy("place.source").agg(F.sum("words").alias("source_size")), weights, share, most)
    ahead = Window.partitionBy("place.source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("place", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    cells = cells.join(targets, F.col("place.source").eqNullSafe(F.col("source"))).drop("source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("place.source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    nth = F.row_number().over(Window.partitionBy("place").orderBy("dice", "size", "tie")) + F.col("ahead")
    crossed = F.floor(offset + rate * nth) - F.floor(offset + rate * (nth - 1))
    return rows.join(cells, "place").select("row", "size", "source_size", "target", crossed.alias("copies"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every row of `docs`, all columns, as often as `mix_sources` takes it."""
    taken = mix_sources(docs, tuple(docs.columns), **settings).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
