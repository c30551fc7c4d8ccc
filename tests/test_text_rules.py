"""Text rules of staging and search on hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricemart.functions import columns as C
from pricemart.plans import analytics


def test_dates_and_decimals_take_only_their_own_form(spark):
    values = spark.createDataFrame([("1/2/2024",), ("001/01/2024",), ("1/1/2024\n",), ("31/02/2024",)], "v string")
    found = [r[0] for r in values.select(C.parse_day_first_date("v", strict=False)).collect()]
    assert found == [dt.date(2024, 2, 1), None, None, None]
    with pytest.raises(Exception, match="unparseable"):
        values.select(C.parse_day_first_date("v")).collect()
    numbers = spark.createDataFrame([("5,89",), ("1e1",), ("1.234,56",)], "v string")
    assert [str(r[0]) for r in numbers.select(C.parse_comma_decimal("v")).collect()] == ["5.890", "None", "None"]


def test_backslash_in_a_search_stands_for_itself(spark):
    cities = spark.createDataFrame([("A\\B",), ("AB",)], "city string")
    assert [r.city for r in analytics.search_city_values(cities, "A\\%").collect()] == ["A\\B"]


def test_robust_median_keeps_groups_without_a_product(spark):
    week = dt.date(2024, 1, 1)
    rows = [(week, "SP", None, p) for p in (5.0, 5.1, 5.2, 50.0)] + [(week, None, "GNV", 3.0)]
    prices = spark.createDataFrame(rows, "week date, state string, product string, sale_price double").withColumn("sale_price", F.col("sale_price").cast("decimal(10,3)"))
    found = {(r.state, r["product"]): (r.robust_median, r.n_dropped) for r in analytics.robust_weekly_median(prices).collect()}
    assert found == {("SP", None): (5.1, 1), (None, "GNV"): (3.0, 0)}


def test_filter_on_a_date_parses_it_few_times(spark):
    days = spark.createDataFrame([(" 1/2/2024 ",), (None,)], "day string").select(C.parse_day_first_date("day").alias("d")).where("d is not null")
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    filtered = next(line for line in plan.splitlines() if "Filter" in line)
    assert filtered.count("day#") <= 4
    assert [r.d for r in days.collect()] == [dt.date(2024, 2, 1)]
