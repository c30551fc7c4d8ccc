"""The layered models: staged -> validated -> dimensions, fact, weekly summary.

Each model is a pure function of DataFrames, so Catalyst sees one plan from
the bronze scan to the mart and prunes columns and pushes filters through
all of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions import columns as C
from pricemart.operators.dedup import dedup_latest, desc_nulls_lowest, latest_snapshot
from pricemart.operators.joins import attach_region, enrich_states

STAGED_COLUMNS = [
    "region_code",
    "state",
    "city",
    "station_name",
    "tax_id",
    "street",
    "street_number",
    "district",
    "postcode",
    "product",
    "observed_on",
    "sale_price",
    "purchase_price",
    "unit",
    "brand",
    "source_file",
    "ingested_at",
]

# Observation key: one survey visit of a station for a product on a day.
OBSERVATION_KEY = ["tax_id", "product", "observed_on"]

# The same groups of rows, as `gather_observations` distributes them.
GATHERED_KEY = ["tax_id", "observed_month", "product", "observed_on"]

# Winner order among rows of one observation key: newest load first, then the
# greatest file name, then every remaining staged column, so ties are total.
WINNER_ORDER = [
    "ingested_at",
    "source_file",
    "sale_price",
    "purchase_price",
    "region_code",
    "state",
    "city",
    "station_name",
    "street",
    "street_number",
    "district",
    "postcode",
    "unit",
    "brand",
]

# What decides the price and place of a winner. The columns after the city can change neither.
PRICE_ORDER = WINNER_ORDER[: WINNER_ORDER.index("city") + 1]

VALIDATED_COLUMNS = ["observation_id"] + STAGED_COLUMNS + ["has_margin", "is_negative_margin"]

FACT_COLUMNS = [
    "observation_id",
    "tax_id",
    "product",
    "location_id",
    "observed_on",
    "brand",
    "sale_price",
    "purchase_price",
    "gross_margin",
    "margin_ratio",
    "is_negative_margin",
    "source_file",
    "ingested_at",
]

SUMMARY_COLUMNS = [
    "week",
    "state",
    "region",
    "product",
    "n_observations",
    "median_price",
    "p25_price",
    "p75_price",
    "min_price",
    "max_price",
    "weekly_change",
]


def stage_observations(bronze: DataFrame, strict_dates: bool = True) -> DataFrame:
    """Type and normalise every bronze row; repeats are kept and the address
    complement is dropped."""
    return bronze.select(
        C.trim_text("region_code").alias("region_code"),
        C.trim_text("state").alias("state"),
        C.normalize_place("city").alias("city"),
        C.trim_text("station_name").alias("station_name"),
        C.digits_only("tax_id").alias("tax_id"),
        C.trim_text("street").alias("street"),
        C.trim_text("street_number").alias("street_number"),
        C.trim_text("district").alias("district"),
        C.trim_text("postcode").alias("postcode"),
        C.normalize_code("product").alias("product"),
        C.parse_day_first_date("observed_on", strict=strict_dates).alias("observed_on"),
        C.parse_comma_decimal("sale_price").alias("sale_price"),
        C.parse_comma_decimal("purchase_price").alias("purchase_price"),
        C.normalize_unit("unit").alias("unit"),
        C.normalize_code("brand").alias("brand"),
        F.col("source_file"),
        F.col("ingested_at").cast("timestamp_ntz").alias("ingested_at"),
    )


def has_valid_key():
    """Whether an observation's key has a date and a 14-character tax id. Rows of
    other keys, which may be very many, never count."""
    return F.col("observed_on").isNotNull() & (F.length("tax_id") == 14)


def is_valid(df: DataFrame):
    """Validity of a winning observation: positive sale price, a date and a
    14-character tax id."""
    return F.col("sale_price").isNotNull() & (F.col("sale_price") > 0) & has_valid_key()


def gather_observations(staged: DataFrame) -> DataFrame:
    """The staged rows with a valid key, all rows of an observation in one
    partition; windows over `GATHERED_KEY` need no further shuffle.

    Rows travel by station and month, sorted by station. Neighbours then share
    nearly all of their text, and the shuffle compresses to a fraction. The
    month keeps a tax id that very many rows carry from meeting in one task."""
    rows = staged.where(has_valid_key()).withColumn("observed_month", C.month_start("observed_on"))
    return rows.sortWithinPartitions("tax_id").repartition("tax_id", "observed_month")


def observation_winners(staged: DataFrame) -> DataFrame:
    """One row per valid observation key: the newest row, which itself may be invalid."""
    return dedup_latest(gather_observations(staged), GATHERED_KEY, WINNER_ORDER).drop("observed_month")


def with_validation_columns(winners: DataFrame) -> DataFrame:
    """Add the observation id and the margin flags to valid winners."""
    purchase = F.col("purchase_price")
    return winners.select(
        C.surrogate_key(*OBSERVATION_KEY).alias("observation_id"),
        *STAGED_COLUMNS,
        (purchase.isNotNull() & (purchase > 0)).alias("has_margin"),
        (purchase.isNotNull() & (F.col("sale_price") < purchase)).alias("is_negative_margin"),
    )


def validate_observations(staged: DataFrame) -> DataFrame:
    """Deduplicate to one row per (tax id, product, day), newest load winning,
    then keep the winner only if it is valid. An older valid row never takes
    the place of an invalid winner."""
    winners = observation_winners(staged)
    return with_validation_columns(winners.where(is_valid(winners)))


def dim_location(valid: DataFrame, states: DataFrame) -> DataFrame:
    """One row per distinct (state, city) of validated rows, with the state's
    name and region from the lookup (exact match on the code)."""
    locations = valid.select("state", "city").distinct()
    enriched = enrich_states(locations, states)
    return enriched.select(
        C.surrogate_key("state", "city").alias("location_id"), "state", "city", "state_name", "region"
    )


def dim_product(valid: DataFrame) -> DataFrame:
    """One row per product with its greatest unit spelling and its category."""
    return valid.groupBy("product").agg(F.max("unit").alias("unit")).select(
        "product", "unit", C.categorize_product("product").alias("category")
    )


def dim_station(valid: DataFrame) -> DataFrame:
    """Latest known attributes of each station: its row with the latest day,
    then newest load, greatest file and greatest product."""
    latest = latest_snapshot(valid, "tax_id", ["observed_on", "ingested_at", "source_file", "product"])
    return latest.select(
        "tax_id",
        "station_name",
        "street",
        "street_number",
        "district",
        "postcode",
        "city",
        "state",
        F.col("brand").alias("current_brand"),
        F.col("observed_on").alias("last_observed_on"),
    )


def location_key():
    """The location key of a row, computed in place.

    The location dimension holds every (state, city) of the validated rows, and
    its key is a pure function of that pair, so resolving a validated row's
    location needs no join: it is the key of its own pair, or NULL when either
    part is NULL (an equality join never matches NULL).
    """
    return F.when(
        F.col("state").isNotNull() & F.col("city").isNotNull(), C.surrogate_key("state", "city")
    )


def with_margins(valid: DataFrame) -> DataFrame:
    """Add gross margin (exact) and margin ratio (double, 4 decimals) where
    the observation has a usable purchase price."""
    has_margin = F.col("has_margin")
    gross = (F.col("sale_price") - F.col("purchase_price")).cast("decimal(11,3)")
    ratio = C.round_half_away(gross.cast("double") / F.col("purchase_price").cast("double"), 4)
    return valid.withColumn("gross_margin", F.when(has_margin, gross)).withColumn(
        "margin_ratio", F.when(has_margin, ratio)
    )


def fact_price(valid: DataFrame) -> DataFrame:
    """One row per validated observation with its location key and margins."""
    return with_margins(valid).withColumn("location_id", location_key()).select(*FACT_COLUMNS)


def located_facts(valid: DataFrame, states: DataFrame) -> DataFrame:
    """Price facts that resolve to a location, with state, city and region.

    Equivalent to joining the fact to the location dimension on its key, but
    computed from the validated rows directly: no shuffle join.
    """
    facts = with_margins(valid.where(F.col("state").isNotNull() & F.col("city").isNotNull()))
    facts = facts.withColumn("location_id", location_key()).withColumn("week", C.week_start("observed_on"))
    return attach_region(facts, states)


def weekly_summary(located: DataFrame) -> DataFrame:
    """Per (week, state, region, product): count, exact truncated quartiles,
    extremes and the change of the median against the previous observed week
    of the same (state, product), however far back."""
    return summary_of_prices(located.withColumn("n", F.lit(1)))


def price_counts(located: DataFrame) -> DataFrame:
    """How often each price occurs in a (week, state, product). The quartiles of
    a group follow from its counts, which are as few as its different prices."""
    return located.groupBy("week", "state", "product", "sale_price").agg(F.count(F.lit(1)).alias("n"))


def price_counts_of_versions(staged: DataFrame, versions: Sequence[str]) -> DataFrame:
    """`price_counts` of several versions of the observations at once.

    Each version is a boolean column that says which rows it has, and becomes the
    count of its valid, located winners. Rows that versions share are typed,
    shuffled and sorted once, with only the columns that prices depend on."""
    newest_first = Window.partitionBy(*GATHERED_KEY).orderBy(*[desc_nulls_lowest(c) for c in PRICE_ORDER])
    until_here = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = gather_observations(staged).select(
        "*", *[(F.col(v) & (F.count_if(F.col(v)).over(until_here) == 1)).alias(f"__wins_{v}") for v in versions]
    )
    wins = reduce(Column.__or__, [F.col(f"__wins_{v}") for v in versions])
    located = rows.where(wins & is_valid(rows) & F.col("state").isNotNull() & F.col("city").isNotNull())
    return located.groupBy(C.week_start("observed_on").alias("week"), "state", "product", "sale_price").agg(
        *[F.count_if(F.col(f"__wins_{v}")).alias(v) for v in versions]
    )


def summary_of_prices(prices: DataFrame) -> DataFrame:
    """`weekly_summary` of prices that occur `n` times each."""
    q = "__quartiles"
    grouped = prices.groupBy("week", "state", "region", "product").agg(
        F.sum("n").alias("n_observations"),
        C.truncated_quantiles(F.col("sale_price"), times=F.col("n")).alias(q),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
    )
    summary = grouped.select(
        "week",
        "state",
        "region",
        "product",
        "n_observations",
        C.quantile_at(F.col(q), 1).alias("median_price"),
        C.quantile_at(F.col(q), 0).alias("p25_price"),
        C.quantile_at(F.col(q), 2).alias("p75_price"),
        "min_price",
        "max_price",
    )
    prev = F.lag("median_price").over(Window.partitionBy("state", "product").orderBy("week"))
    return summary.withColumn("weekly_change", C.relative_change(F.col("median_price"), prev)).select(
        *SUMMARY_COLUMNS
    )
