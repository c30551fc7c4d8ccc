"""The filter before joins: it loses no match and lets few other rows through."""

from pyspark.sql import functions as F

from pricemart.llm.common import maybe_among


def test_filter_keeps_all_matches_and_few_others(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("line"))
    keys = rows.where("id % 10 = 0").select("line")
    found = {r.id for r in maybe_among(rows, "line", keys).collect()}
    assert set(range(0, 20_000, 10)) <= found and len(found) < 2_020


def test_filter_without_keys_or_with_null_hashes(spark):
    rows = spark.createDataFrame([(1, 5), (2, None), (3, -7)], "id long, line long")
    assert maybe_among(rows, "line", rows.where("false")).count() == 0
    assert sorted(r.id for r in maybe_among(rows, "line", rows).collect()) == [1, 3]
