"""Observations are deduplicated in one compact shuffle, and once in a job."""

import re

from pyspark.sql import functions as F

from pricemart.plans import analytics as A
from pricemart.plans import models as M
from pricemart.plans import withdrawal as W
from pricemart.tables import BRONZE_SCHEMA

SHUFFLE = r"Exchange hashpartitioning\(([^)]*)\)"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def counted(spark, column):
    """`column`, and a count of how often it is worked out."""
    seen = spark.sparkContext.accumulator(0)

    def passed(value):
        seen.add(1)
        return value

    return F.udf(passed, "string")(column), seen


def test_rows_are_shuffled_once_sorted_by_station(spark):
    staged = M.stage_observations(spark.createDataFrame([], BRONZE_SCHEMA))
    text = plan(M.validate_observations(staged))
    assert len(re.findall(SHUFFLE, text)) == 1
    assert re.search(r"Exchange hashpartitioning\(tax_id#\d+, observed_month#\d+[^\n]*\n[^\n]*Sort \[tax_id", text)


def test_a_withdrawal_finds_its_changes_in_one_shuffle(spark):
    staged = M.stage_observations(spark.createDataFrame([], BRONZE_SCHEMA))
    assert len(re.findall(SHUFFLE, plan(W.changed_facts(staged, "a.csv")))) == 1


def test_station_groups_find_the_stations_once(spark):
    columns = "tax_id string, postcode string, street_number string, state string, city string"
    rows = [("1", "10", "7", "SP", "A"), ("2", "1-0", " 7", "SP", "B"), ("3", "11", "7", "SP", "C")]
    tax_id, seen = counted(spark, F.col("tax_id"))
    found = A.station_groups_by_address(spark.createDataFrame(rows, columns).withColumn("tax_id", tax_id)).collect()
    assert sorted(map(tuple, found)) == [("1", "1", 2), ("2", "1", 2), ("3", "3", 1)]
    assert seen.value == len(rows)


def test_robust_medians_read_the_prices_once(spark):
    rows = [("2024-07-01", "SP", "GNV", p) for p in (5.0, 5.1, 5.2, 9.0)]
    state, seen = counted(spark, F.col("state"))
    located = spark.createDataFrame(rows, "week string, state string, product string, sale_price double").withColumn("state", state)
    (found,) = A.robust_weekly_median(located).collect()
    assert (found.robust_median, found.n_kept, found.n_dropped, found.rounds) == (5.1, 3, 1, 1)
    assert seen.value == len(rows)
