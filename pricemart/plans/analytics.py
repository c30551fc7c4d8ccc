"""Analyses over the price marts.

Inputs are the frames built in `pricemart.plans.models`:

- `located`: price facts that resolve to a location, with state, city,
  region and week (see `models.located_facts`);
- `summary`: the weekly summary (`models.weekly_summary`);
- `staged` / `validated`: the observation layers;
- `stations`: the station dimension.

Every group-level statistic is a partial (map-side) aggregate; windows run
only over frames already reduced to one row per group, so a hot state, city
or station never sends its raw rows to a single task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions import columns as C
from pricemart.operators.dedup import top_one_per_group
from pricemart.operators.graph import connected_components
from pricemart.plans.models import OBSERVATION_KEY, WINNER_ORDER, is_valid
from pricemart.tables import checkpoint_root, stored

# Brand label the survey uses for stations that fly no brand.
UNBRANDED = "BRANCA"

# Day the linear price trend counts its weeks from.
TREND_ORIGIN = "2024-01-01"


def _same(a: DataFrame, b: DataFrame, cols: list[str]) -> Column:
    """Null-safe equality on `cols`, so a NULL product joins its own group."""
    cond = None
    for c in cols:
        term = a[c].eqNullSafe(b[c])
        cond = term if cond is None else cond & term
    return cond


def _quartile_columns(price: str = "sale_price") -> list[Column]:
    q = C.truncated_quantiles(F.col(price))
    return [q.alias("__q")]


def _quartiles_out() -> list[Column]:
    return [
        C.quantile_at(F.col("__q"), 1).alias("median_price"),
        C.quantile_at(F.col("__q"), 0).alias("p25_price"),
        C.quantile_at(F.col("__q"), 2).alias("p75_price"),
    ]


# ---------------------------------------------------------------- summaries


def city_weekly_summary(located: DataFrame) -> DataFrame:
    """Count, exact truncated quartiles and extremes per week, city and product."""
    g = located.groupBy("week", "state", "city", "product").agg(
        F.count(F.lit(1)).alias("n_observations"),
        *_quartile_columns(),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
    )
    return g.select(
        "week", "state", "city", "product", "n_observations", *_quartiles_out(), "min_price", "max_price"
    )


def monthly_state_summary(located: DataFrame) -> DataFrame:
    """Monthly count, distinct stations, exact median and extremes per state and product."""
    return located.withColumn("month", C.month_start("observed_on")).groupBy("month", "state", "product").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.countDistinct("tax_id").alias("n_stations"),
        C.truncated_median(F.col("sale_price")).alias("median_price"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
    )


def distinct_stations_weekly(located: DataFrame) -> DataFrame:
    """Distinct stations and rows per week, state and product."""
    return located.groupBy("week", "state", "product").agg(
        F.countDistinct("tax_id").alias("n_stations"), F.count(F.lit(1)).alias("n_observations")
    )


def weekly_summary_rollup(located: DataFrame) -> DataFrame:
    """Weekly count and exact median per product at state, region and country
    level. Rows are counted per price first, so the grouping sets multiply only
    these counts."""
    prices = located.groupBy("week", "product", "region", "state", "sale_price").agg(F.count(F.lit(1)).alias("n"))
    g = prices.groupingSets(
        [["week", "product", "region", "state"], ["week", "product", "region"], ["week", "product"]],
        "week",
        "product",
        "region",
        "state",
    ).agg(
        F.sum("n").alias("n_observations"),
        C.truncated_median(F.col("sale_price"), F.col("n")).alias("median_price"),
        F.grouping_id().alias("__level"),
    )
    # grouping_id bits follow (week, product, region, state): 0 keeps all four,
    # 1 rolls up state, 3 rolls up region and state.
    level = F.when(F.col("__level") == 0, "state").when(F.col("__level") == 1, "region").otherwise("country")
    return g.select("week", "product", level.alias("level"), "region", "state", "n_observations", "median_price")


def regional_price_gap(located: DataFrame) -> DataFrame:
    """Per week and product, the most and least expensive region by exact
    truncated median and the gap between them (weeks with two or more regions).
    Ties go to the region name first in code-point order."""
    g = located.where(F.col("region").isNotNull()).groupBy("week", "product", "region").agg(
        C.truncated_median(F.col("sale_price")).alias("median")
    )
    by_week = Window.partitionBy("week", "product")
    ranked = (
        g.withColumn("__top", F.row_number().over(by_week.orderBy(F.col("median").desc(), F.col("region").asc())))
        .withColumn("__bottom", F.row_number().over(by_week.orderBy(F.col("median").asc(), F.col("region").asc())))
        .withColumn("n_regions", F.count(F.lit(1)).over(by_week))
    )
    out = ranked.where((F.col("n_regions") >= 2) & ((F.col("__top") == 1) | (F.col("__bottom") == 1))).groupBy(
        "week", "product", "n_regions"
    ).agg(
        F.max(F.when(F.col("__top") == 1, F.col("region"))).alias("top_region"),
        F.max(F.when(F.col("__top") == 1, F.col("median"))).alias("top_median"),
        F.max(F.when(F.col("__bottom") == 1, F.col("region"))).alias("bottom_region"),
        F.max(F.when(F.col("__bottom") == 1, F.col("median"))).alias("bottom_median"),
    )
    return out.select(
        "week",
        "product",
        F.col("n_regions").cast("bigint").alias("n_regions"),
        "top_region",
        "top_median",
        "bottom_region",
        "bottom_median",
        (F.col("top_median") - F.col("bottom_median")).cast("decimal(11,3)").alias("gap"),
    )


def ethanol_gasoline_ratio(summary: DataFrame) -> DataFrame:
    """Ethanol to gasoline median ratio per week and state where both are surveyed."""
    pair = summary.where(F.col("product").isin("ETANOL", "GASOLINA")).groupBy("week", "state").agg(
        F.max(F.when(F.col("product") == "ETANOL", F.col("median_price"))).alias("ethanol_median"),
        F.max(F.when(F.col("product") == "GASOLINA", F.col("median_price"))).alias("gasoline_median"),
        F.count_if(F.col("product") == "ETANOL").alias("__e"),
        F.count_if(F.col("product") == "GASOLINA").alias("__g"),
    )
    return pair.where((F.col("__e") > 0) & (F.col("__g") > 0)).select(
        "week",
        "state",
        "ethanol_median",
        "gasoline_median",
        C.ratio(F.col("ethanol_median"), F.col("gasoline_median"), 4).alias("ratio"),
    )


def _by_week_days(frame_lo: int, frame_hi: int) -> Window:
    return (
        Window.partitionBy("state", "product")
        .orderBy(F.unix_date(F.col("week")))
        .rangeBetween(frame_lo, frame_hi)
    )


def moving_median_4w(summary: DataFrame) -> DataFrame:
    """Mean of the weekly medians of the last four calendar weeks (present ones only)."""
    w = _by_week_days(-21, 0)
    return summary.select(
        "week",
        "state",
        "product",
        F.count(F.lit(1)).over(w).alias("n_weeks_used"),
        F.avg(F.col("median_price").cast("double")).over(w).alias("avg_median_4w"),
    )


def year_over_year_change(summary: DataFrame) -> DataFrame:
    """Change of each weekly median against the same week 364 days earlier."""
    w = _by_week_days(-364, -364)
    prev = summary.select(
        "week",
        "state",
        "product",
        "median_price",
        F.max("median_price").over(w).alias("prev_year_median"),
        F.count(F.lit(1)).over(w).alias("__n"),
    )
    return prev.where(F.col("__n") > 0).select(
        "week",
        "state",
        "product",
        "median_price",
        "prev_year_median",
        C.relative_change(F.col("median_price"), F.col("prev_year_median")).alias("yoy_change"),
    )


def weekly_change_calendar(summary: DataFrame) -> DataFrame:
    """Change against exactly the previous calendar week (NULL when it is missing)."""
    w = _by_week_days(-7, -7)
    prev = summary.select(
        "week", "state", "product", "median_price", F.max("median_price").over(w).alias("prev_week_median")
    )
    return prev.select(
        "week",
        "state",
        "product",
        "median_price",
        "prev_week_median",
        C.relative_change(F.col("median_price"), F.col("prev_week_median")).alias("change_vs_prev_week"),
    )


def latest_summary_weeks(summary: DataFrame, n: int = 10) -> DataFrame:
    """The n summary rows of the newest weeks (a top-n, not a full sort)."""
    return summary.orderBy(
        F.col("week").desc_nulls_last(), F.col("state").asc_nulls_last(), F.col("product").asc_nulls_last()
    ).limit(n)


def state_price_ranking_latest_week(summary: DataFrame) -> DataFrame:
    """States ranked by median price per product in the summary's latest week.
    The summary (small: weeks x states x products) is materialised once for
    the latest-week lookup and the ranking."""
    checkpoint_root(summary.sparkSession)
    summary = summary.checkpoint()
    latest = summary.select(F.max("week")).scalar()
    week = summary.where(F.col("week") == latest)
    w = Window.partitionBy("product").orderBy(F.col("median_price").asc(), F.col("state").asc())
    return week.select(
        "product", "state", F.row_number().over(w).cast("bigint").alias("rank"), "median_price", "n_observations"
    )


def cheapest_stations_latest_week(located: DataFrame, n: int = 3) -> DataFrame:
    """The n cheapest stations per city and product in the latest surveyed
    week. `located` is read twice (latest date, then that week's rows), so
    pass a materialised frame."""
    latest = C.week_start(located.select(F.max("observed_on")).scalar())
    per_station = (
        located.where(F.col("week") == latest)
        .groupBy("state", "city", "product", "tax_id")
        .agg(F.min("sale_price").alias("price"))
    )
    w = Window.partitionBy("state", "city", "product").orderBy(F.col("price").asc(), F.col("tax_id").asc())
    ranked = per_station.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= n).select("state", "city", "product", "rank", "tax_id", "price")


def price_dispersion_top_cities(city_summary: DataFrame, min_n: int = 5, n: int = 5) -> DataFrame:
    """Cities with the widest interquartile range per week and product."""
    iqr = (F.col("p75_price") - F.col("p25_price")).cast("decimal(10,3)")
    w = Window.partitionBy("week", "product").orderBy(
        F.col("iqr").desc(), F.col("state").asc(), F.col("city").asc()
    )
    ranked = (
        city_summary.where(F.col("n_observations") >= min_n)
        .withColumn("iqr", iqr)
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
    )
    return ranked.where(F.col("rank") <= n).select("week", "product", "rank", "state", "city", "iqr", "n_observations")


def rising_price_streaks(summary: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Maximal runs of consecutive calendar weeks whose median kept rising."""
    by_week = Window.partitionBy("state", "product").orderBy("week")
    rows = summary.select(
        "state",
        "product",
        "week",
        "median_price",
        "weekly_change",
        F.lag("median_price").over(by_week).alias("prev_median"),
    ).where(F.col("weekly_change") > 0)
    # Within rising rows, consecutive weeks share week - 7 * position.
    island = F.date_sub(F.col("week"), (F.row_number().over(by_week) * 7).cast("int"))
    runs = rows.withColumn("__island", island).groupBy("state", "product", "__island").agg(
        F.min("week").alias("start_week"),
        F.max("week").alias("end_week"),
        F.count(F.lit(1)).alias("n_weeks"),
        F.min_by("prev_median", "week").alias("__before"),
        F.max_by("median_price", "week").alias("__end_median"),
    )
    return runs.where(F.col("n_weeks") >= min_weeks).select(
        "state",
        "product",
        "start_week",
        "end_week",
        "n_weeks",
        C.relative_change(F.col("__end_median"), F.col("__before")).alias("total_change"),
    )


def weekly_price_trend(summary: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Least-squares line through the weekly medians of each state and product."""
    t = (F.datediff(F.col("week"), F.lit(TREND_ORIGIN).cast("date")) / F.lit(7.0)).cast("double")
    y = F.col("median_price").cast("double")
    fit = summary.groupBy("state", "product").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.regr_slope(y, t).alias("slope"),
        F.regr_intercept(y, t).alias("intercept"),
        F.regr_r2(y, t).alias("r2"),
    )
    return fit.where(F.col("n_weeks") >= min_weeks)


# ---------------------------------------------------------------- markets and outliers


def _with_summary(located: DataFrame, summary: DataFrame, cols: list[str]) -> DataFrame:
    """Attach summary columns to each located fact by (week, state, product).

    A plain equi-join: AQE broadcasts the summary when its measured size is
    small and splits skewed partitions otherwise.
    """
    s = summary.select("week", "state", "product", *cols)
    return located.join(s, _same(located, s, ["week", "state", "product"]), "inner").select(
        located["*"], *[s[c] for c in cols]
    )


def station_price_vs_market(located: DataFrame, summary: DataFrame) -> DataFrame:
    """Each located observation against its state's weekly median."""
    j = _with_summary(located, summary, ["median_price"]).withColumnRenamed("median_price", "market_median")
    diff = (F.col("sale_price") - F.col("market_median")).cast("decimal(11,3)")
    return j.select(
        "observation_id",
        "tax_id",
        "week",
        "state",
        "product",
        "sale_price",
        "market_median",
        diff.alias("diff"),
        C.ratio(diff, F.col("market_median"), 4).alias("rel_diff"),
    )


def price_outliers_weekly(located: DataFrame, summary: DataFrame, k: float = 1.5) -> DataFrame:
    """Observations beyond the interquartile fences of their state, week and product."""
    j = _with_summary(located, summary, ["p25_price", "p75_price"])
    kk = F.lit(Decimal(str(k)))
    iqr = F.col("p75_price") - F.col("p25_price")
    low = F.col("sale_price") < F.col("p25_price") - kk * iqr
    high = F.col("sale_price") > F.col("p75_price") + kk * iqr
    side = F.when(low, "low").when(high, "high")
    return j.withColumn("side", side).where(F.col("side").isNotNull()).select(
        "observation_id", "tax_id", "week", "state", "product", "sale_price", "p25_price", "p75_price", "side"
    )


def station_price_position(located: DataFrame) -> DataFrame:
    """Each station's average position within its city's weekly price
    distribution per product: 0 cheapest, 1 dearest, mid-rank for ties
    ((prices below + half the equal prices) / observations).

    Positions come from a per-group price histogram (one row per distinct
    price, bounded by the price grid) with a running count, joined back to
    the observations, so a city holding a large share of rows never lands
    in one window partition.
    """
    group = ["week", "state", "city", "product"]
    hist = located.groupBy(*group, "sale_price").agg(F.count(F.lit(1)).alias("__eq"))
    by_price = Window.partitionBy(*group).orderBy("sale_price")
    below = F.coalesce(F.sum("__eq").over(by_price.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("__eq").over(Window.partitionBy(*group))
    keys = group + ["sale_price"]
    hist = hist.select(
        *[F.col(k).alias(f"__h_{k}") for k in keys],
        ((below + F.col("__eq") * 0.5) / total).cast("double").alias("__position"),
    )
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__h_{k}"))
        cond = term if cond is None else cond & term
    j = located.select("tax_id", *keys).join(hist, cond, "inner")
    return j.groupBy("tax_id", "product").agg(
        F.count(F.lit(1)).alias("n_observations"), F.avg("__position").alias("avg_position")
    )


def chain_price_vs_market(located: DataFrame, summary: DataFrame, min_stations: int = 1) -> DataFrame:
    """Each company's weekly median against its state's market median.

    A company is a tax-id root (its first 8 characters); raise `min_stations`
    to keep only chains with that many stations among the located facts. Per (week, state,
    product, chain): rows, stations, the chain's exact truncated median, the
    market median of the weekly summary, and the premium exact and relative.
    """
    root = F.substring("tax_id", 1, 8)
    facts = located.withColumn("company_root", root)
    if min_stations > 1:
        stations = facts.groupBy("company_root").agg(F.countDistinct("tax_id").alias("__n"))
        facts = facts.join(stations.where(F.col("__n") >= min_stations), "company_root", "left_semi")
    g = facts.groupBy("week", "state", "product", "company_root").agg(
        F.count(F.lit(1)).alias("n_observations"),
        F.countDistinct("tax_id").alias("n_stations"),
        C.truncated_median(F.col("sale_price")).alias("chain_median"),
    )
    s = summary.select("week", "state", "product", F.col("median_price").alias("market_median"))
    j = g.join(s, _same(g, s, ["week", "state", "product"]), "inner").select(g["*"], "market_median")
    premium = (F.col("chain_median") - F.col("market_median")).cast("decimal(11,3)")
    return j.select(
        "week",
        "state",
        "product",
        "company_root",
        "n_observations",
        "n_stations",
        "chain_median",
        "market_median",
        premium.alias("premium"),
        C.ratio(premium, F.col("market_median"), 4).alias("rel_premium"),
    )


def inspection_priority_by_city(located: DataFrame, summary: DataFrame, k: float = 1.5) -> DataFrame:
    """Cities ranked per week and product by the share of their observations
    priced above the upper interquartile fence of their state's week.

    Only cities with at least one such observation appear; rank 1 is the
    highest share, ties by more flagged observations, then state and city.
    """
    j = _with_summary(located, summary, ["p25_price", "p75_price"])
    fence = F.col("p75_price") + F.lit(Decimal(str(k))) * (F.col("p75_price") - F.col("p25_price"))
    g = j.groupBy("week", "state", "city", "product").agg(
        F.count(F.lit(1)).alias("n_observations"), F.count_if(F.col("sale_price") > fence).alias("n_high")
    )
    g = g.where(F.col("n_high") > 0).withColumn("high_share", (F.col("n_high") / F.col("n_observations")).cast("double"))
    w = Window.partitionBy("week", "product").orderBy(
        F.col("high_share").desc(), F.col("n_high").desc(), F.col("state").asc(), F.col("city").asc()
    )
    return g.withColumn("rank", F.row_number().over(w).cast("bigint")).select(
        "week", "product", "rank", "state", "city", "n_observations", "n_high", "high_share"
    )


def brand_price_premium(located: DataFrame) -> DataFrame:
    """Median price of each brand against unbranded stations in the same
    state, week and product."""
    g = located.groupBy("week", "state", "product", "brand").agg(
        F.count(F.lit(1)).alias("n_brand"), C.truncated_median(F.col("sale_price")).alias("brand_median")
    )
    branded = g.where(F.col("brand").isNotNull() & (F.col("brand") != UNBRANDED))
    plain = g.where(F.col("brand") == UNBRANDED).select(
        "week", "state", "product", F.col("brand_median").alias("unbranded_median")
    )
    j = branded.join(plain, _same(branded, plain, ["week", "state", "product"]), "inner")
    return j.select(
        branded["week"],
        branded["state"],
        branded["product"],
        "brand",
        "n_brand",
        "brand_median",
        "unbranded_median",
        (F.col("brand_median") - F.col("unbranded_median")).cast("decimal(11,3)").alias("premium"),
    )


def margin_by_brand_region(located: DataFrame) -> DataFrame:
    """Margin level and share of below-cost sales per region, brand and product."""
    return located.where(F.col("gross_margin").isNotNull()).groupBy("region", "brand", "product").agg(
        F.count(F.lit(1)).alias("n_with_margin"),
        (F.sum("gross_margin").cast("double") / F.count(F.lit(1))).alias("avg_gross_margin"),
        F.avg("margin_ratio").cast("double").alias("avg_margin_ratio"),
        (F.count_if(F.col("is_negative_margin")) / F.count(F.lit(1))).cast("double").alias("negative_share"),
    )


def robust_weekly_median(located: DataFrame, k: float = 3.0) -> DataFrame:
    """Weekly median per state and product after repeatedly dropping prices
    more than k median absolute deviations from the median.

    Prices are first reduced to (group, price, multiplicity), so each pass
    works on distinct prices with weighted exact medians. Groups that stop
    changing leave the loop; the loop ends when no group drops anything.
    Every pass is checkpointed, so lineage stays one pass deep.
    """
    # One struct as key: joins then match groups whose state or product is NULL.
    keys = ["group"]
    prices = located.groupBy(F.struct("week", "state", "product").alias("group"), (F.col("sale_price") * 1000).cast("bigint").alias("p")).agg(
        F.count(F.lit(1)).alias("w")
    )
    # Read once more at the end, for the totals.
    prices = stored(prices, "robust-prices")
    totals = prices.groupBy(*keys).agg(F.sum("w").alias("n_total"))
    current = prices.withColumn("r", F.lit(0).cast("bigint"))
    finished: list[DataFrame] = []
    group = Window.partitionBy(*keys)
    while True:
        m = current.groupBy(*keys).agg(F.percentile("p", 0.5, F.col("w")).alias("m"))
        dev = current.join(m, keys).withColumn("d", F.abs(F.col("p") - F.col("m")))
        mad = dev.groupBy(*keys).agg(F.percentile("d", 0.5, F.col("w")).alias("mad"))
        marked = dev.join(mad, keys).withColumn(
            "drop", (F.col("mad") > 0) & (F.col("d") > F.lit(k) * F.col("mad"))
        )
        marked = marked.withColumn("any_drop", F.max(F.col("drop").cast("int")).over(group)).checkpoint()
        finished.append(
            marked.where(F.col("any_drop") == 0)
            .groupBy(*keys)
            .agg(F.first("m").alias("m"), F.sum("w").alias("n_kept"), F.first("r").alias("rounds"))
        )
        current = (
            marked.where((F.col("any_drop") == 1) & ~F.col("drop"))
            .select(*keys, "p", "w", (F.col("r") + 1).alias("r"))
            .checkpoint()
        )
        if current.isEmpty():
            break
    final = finished[0]
    for part in finished[1:]:
        final = final.unionByName(part)
    return final.join(totals, keys).select(
        "group.*",
        (F.col("m") / F.lit(1000.0)).alias("robust_median"),
        F.col("n_kept").cast("bigint").alias("n_kept"),
        (F.col("n_total") - F.col("n_kept")).cast("bigint").alias("n_dropped"),
        F.col("rounds").cast("bigint").alias("rounds"),
    )


# ---------------------------------------------------------------- stations


def brand_share_by_state(stations: DataFrame) -> DataFrame:
    """Share of stations per current brand within each state."""
    g = stations.groupBy("state", "current_brand").agg(F.count(F.lit(1)).alias("n_stations"))
    total = F.sum("n_stations").over(Window.partitionBy("state"))
    return g.withColumn("share", (F.col("n_stations") / total).cast("double"))


def station_activity(validated: DataFrame) -> DataFrame:
    """First and last visit, distinct days, weeks and products per station.

    Distinct days, weeks and products are sets bounded by the calendar and the
    product list, so one hash aggregation counts them without expanding rows.
    """
    return validated.groupBy("tax_id").agg(
        F.min("observed_on").alias("first_observed_on"),
        F.max("observed_on").alias("last_observed_on"),
        F.size(F.collect_set("observed_on")).cast("bigint").alias("n_days"),
        F.size(F.collect_set(C.week_start("observed_on"))).cast("bigint").alias("n_weeks"),
        F.size(F.collect_set("product")).cast("bigint").alias("n_products"),
        F.count(F.lit(1)).alias("n_observations"),
    )


def stale_stations(validated: DataFrame, days: int = 28) -> DataFrame:
    """Stations whose last visit is more than `days` before the newest observation.

    The per-station last visits (one row per station) are materialised once;
    the newest observation overall is their maximum.
    """
    checkpoint_root(validated.sparkSession)
    last = validated.groupBy("tax_id").agg(F.max("observed_on").alias("last_observed_on")).checkpoint()
    as_of = last.select(F.max("last_observed_on")).scalar()
    since = F.datediff(as_of, F.col("last_observed_on")).cast("bigint")
    return last.withColumn("days_since", since).where(F.col("days_since") > days)


def station_groups_by_company(validated: DataFrame) -> DataFrame:
    """Branches grouped by the company root of the tax id, with their reach."""
    located = F.when(F.col("state").isNotNull() & F.col("city").isNotNull(), F.struct("state", "city"))
    return validated.withColumn("company_root", F.substring("tax_id", 1, 8)).groupBy("company_root").agg(
        F.size(F.collect_set("tax_id")).cast("bigint").alias("n_stations"),
        F.size(F.collect_set("state")).cast("bigint").alias("n_states"),
        F.size(F.collect_set(located)).cast("bigint").alias("n_locations"),
        F.size(F.collect_set("brand")).cast("bigint").alias("n_brands"),
        F.count(F.lit(1)).alias("n_observations"),
    )


def station_name_changes(validated: DataFrame) -> DataFrame:
    """Days on which a station's trade name differs from its previous named day."""
    daily = (
        validated.where(F.col("station_name").isNotNull())
        .groupBy("tax_id", "observed_on")
        .agg(F.max("station_name").alias("new_name"))
    )
    prev = F.lag("new_name").over(Window.partitionBy("tax_id").orderBy("observed_on"))
    return (
        daily.withColumn("old_name", prev)
        .where(F.col("old_name").isNotNull() & (F.col("old_name") != F.col("new_name")))
        .select("tax_id", F.col("observed_on").alias("changed_on"), "old_name", "new_name")
    )


def station_brand_history(validated: DataFrame) -> DataFrame:
    """Brand validity intervals per station from the brand flown each survey day."""
    daily = (
        validated.where(F.col("brand").isNotNull())
        .groupBy("tax_id", "observed_on")
        .agg(F.max("brand").alias("brand"))
    )
    return brand_runs(daily)


def brand_runs(daily: DataFrame) -> DataFrame:
    """Collapse (tax_id, observed_on, brand) day rows into maximal same-brand runs."""
    by_day = Window.partitionBy("tax_id").orderBy("observed_on")
    starts = daily.withColumn(
        "__start", F.coalesce((F.lag("brand").over(by_day) != F.col("brand")).cast("int"), F.lit(1))
    ).withColumn("__run", F.sum("__start").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("tax_id", "__run").agg(
        F.min("observed_on").alias("valid_from"),
        F.first("brand").alias("brand"),
        F.max("observed_on").alias("valid_to"),
        F.count(F.lit(1)).alias("n_days"),
    )
    latest = F.max("valid_from").over(Window.partitionBy("tax_id"))
    return runs.select(
        "tax_id", "valid_from", "brand", "valid_to", "n_days", (F.col("valid_from") == latest).alias("is_current")
    )


def station_groups_by_address(stations: DataFrame) -> DataFrame:
    """Stations that are probably one site: linked through an equal address
    (postcode digits and street number) or through the same company root in
    the same state and city, transitively. The group id is its least tax id."""
    # Nodes, links and the result all read the stations, which are found only once.
    stations = stored(stations.select("tax_id", "postcode", "street_number", "state", "city"), "stations")
    number = F.upper(C.strip(F.col("street_number")))
    by_address = stations.where(F.col("postcode").isNotNull() & F.col("street_number").isNotNull()).select(
        F.col("tax_id").alias("node"),
        F.array(F.lit("address"), F.regexp_replace("postcode", "[^0-9]", ""), number).alias("key"),
    )
    by_company = stations.where(F.col("state").isNotNull() & F.col("city").isNotNull()).select(
        F.col("tax_id").alias("node"),
        F.array(F.lit("company"), F.substring("tax_id", 1, 8), F.col("state"), F.col("city")).alias("key"),
    )
    groups = connected_components(by_address.unionByName(by_company))
    everyone = stations.select("tax_id").distinct()
    labelled = everyone.join(groups.withColumnRenamed("node", "tax_id"), "tax_id", "left").select(
        "tax_id", F.coalesce(F.col("component"), F.col("tax_id")).alias("group_id")
    )
    labelled = labelled.checkpoint()
    # Counted and joined back, so a huge group never meets in one task.
    sizes = labelled.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "group_id").select("tax_id", "group_id", "group_size")


# ---------------------------------------------------------------- files and observations


def margin_coverage_by_file(validated: DataFrame) -> DataFrame:
    """How often each file gives a usable purchase price, and how often it is above the sale price."""
    return (
        validated.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_valid"),
            F.count_if(F.col("has_margin")).alias("n_with_margin"),
            F.count_if(F.col("has_margin") & F.col("is_negative_margin")).alias("n_negative"),
        )
        .withColumn("margin_share", (F.col("n_with_margin") / F.col("n_valid")).cast("double"))
    )


def exclusion_breakdown_by_file(staged: DataFrame) -> DataFrame:
    """Where each file's staged rows go: kept, superseded, or the first validity
    rule that drops the winner."""
    totals = staged.groupBy("source_file").agg(F.count(F.lit(1)).alias("staged_rows"))
    winners = top_one_per_group(staged, OBSERVATION_KEY, [F.col(c).desc_nulls_last() for c in WINNER_ORDER])
    price_bad = F.col("sale_price").isNull() | (F.col("sale_price") <= 0)
    date_bad = F.col("observed_on").isNull()
    tax_bad = F.length("tax_id") != 14
    fates = winners.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("__winners"),
        F.count_if(~price_bad & ~date_bad & ~tax_bad).alias("kept"),
        F.count_if(price_bad).alias("bad_price"),
        F.count_if(~price_bad & date_bad).alias("bad_date"),
        F.count_if(~price_bad & ~date_bad & tax_bad).alias("bad_tax_id"),
    )
    j = totals.join(fates, "source_file", "left").fillna(0, ["__winners", "kept", "bad_price", "bad_date", "bad_tax_id"])
    return j.select(
        "source_file",
        "staged_rows",
        "kept",
        (F.col("staged_rows") - F.col("__winners")).alias("superseded"),
        "bad_price",
        "bad_date",
        "bad_tax_id",
    )


def tax_id_format_profile(bronze: DataFrame) -> DataFrame:
    """How each file writes tax ids: bare, masked, padded, missing or other."""
    raw = F.col("tax_id")
    bare = r"^[0-9]{14}\z"
    masked = r"^[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}\z"
    stripped = C.strip(raw)
    fmt = (
        F.when(raw.isNull(), "missing")
        .when(raw.rlike(bare), "bare")
        .when(raw.rlike(masked), "masked")
        .when(stripped.rlike(bare) | stripped.rlike(masked), "padded")
        .otherwise("other")
    )
    return bronze.groupBy("source_file", fmt.alias("format")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.length(C.digits_only(raw)) == 14).alias("n_valid_after_cleaning"),
    )


def _complete_key() -> Column:
    return F.col("tax_id").isNotNull() & F.col("product").isNotNull() & F.col("observed_on").isNotNull()


def within_file_conflicts(staged: DataFrame) -> DataFrame:
    """Keys that one file reports with two or more different prices."""
    return (
        staged.where(_complete_key())
        .groupBy("source_file", *OBSERVATION_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("sale_price").alias("n_prices"),
            F.min("sale_price").alias("min_price"),
            F.max("sale_price").alias("max_price"),
        )
        .where(F.col("n_prices") >= 2)
    )


def price_corrections(staged: DataFrame) -> DataFrame:
    """Keys re-published by several files with different prices, and the price
    that finally wins validation.

    One aggregation per key: the distinct files and prices are small sets
    (bounded by the files that carry a key and by the price grid), so their
    sizes replace distinct counts without expanding the rows; the winner is
    picked in the same pass, with the winner order as a struct compared field
    by field (NULL lowest).
    """
    order = F.struct(*[F.col(c) for c in WINNER_ORDER])
    per_key = (
        staged.where(_complete_key())
        .withColumn("__valid", is_valid(staged))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.size(F.collect_set("source_file")).cast("bigint").alias("n_files"),
            F.size(F.collect_set("sale_price")).cast("bigint").alias("n_prices"),
            F.min("sale_price").alias("min_price"),
            F.max("sale_price").alias("max_price"),
            F.max_by(F.struct("sale_price", "__valid"), order).alias("__winner"),
        )
    )
    return per_key.where((F.col("n_files") >= 2) & (F.col("n_prices") >= 2)).select(
        *OBSERVATION_KEY,
        "n_files",
        "n_prices",
        "min_price",
        "max_price",
        F.when(F.col("__winner.__valid"), F.col("__winner.sale_price")).alias("final_price"),
    )


def report_lag_by_file(staged: DataFrame, late_days: int = 35) -> DataFrame:
    """Per file, the keys it reported first and how long after the visit."""
    first = (
        staged.where(F.col("observed_on").isNotNull())
        .groupBy(*OBSERVATION_KEY)
        .agg(F.min(F.struct("ingested_at", "source_file")).alias("__first"))
    )
    lag = F.datediff(F.to_date(F.col("__first.ingested_at")), F.col("observed_on"))
    return (
        first.select(F.col("__first.source_file").alias("source_file"), lag.alias("lag"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_first"),
            F.max("lag").cast("bigint").alias("max_lag_days"),
            F.count_if(F.col("lag") > late_days).alias("n_late"),
        )
    )


def file_overlap_matrix(staged: DataFrame) -> DataFrame:
    """Keys shared by each pair of source files.

    Keys are first reduced to their set of files, and sets to key counts, so
    pairs are expanded once per distinct file set rather than once per key.
    """
    per_key = (
        staged.where(_complete_key())
        .groupBy(*OBSERVATION_KEY)
        .agg(F.array_sort(F.collect_set("source_file")).alias("files"))
        .where(F.size("files") >= 2)
    )
    per_set = per_key.groupBy("files").agg(F.count(F.lit(1)).alias("n_keys"))
    a = per_set.select("files", "n_keys", F.posexplode("files").alias("i", "file_a"))
    pairs = a.select(
        "n_keys", "file_a", F.explode(F.slice("files", F.col("i") + 2, F.size("files"))).alias("file_b")
    )
    return pairs.groupBy("file_a", "file_b").agg(F.sum("n_keys").cast("bigint").alias("shared_keys"))


def search_city_values(staged: DataFrame, pattern: str = "%ÁGUAS%") -> DataFrame:
    """Distinct staged city names matching a pattern: '%' stands for any run of
    characters, '_' for one, everything else for itself."""
    pattern = pattern.replace("\\", "\\\\")
    return staged.where(F.col("city").isNotNull() & F.col("city").like(pattern)).select("city").distinct()


def unit_spelling_variants(bronze: DataFrame) -> DataFrame:
    """Raw unit spellings per product with counts and the unit they normalise to."""
    g = bronze.groupBy(C.normalize_code("product").alias("product"), F.col("unit").alias("raw_unit")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    g = g.withColumn("unit", C.normalize_unit("raw_unit"))
    n_units = F.size(F.collect_set("unit").over(Window.partitionBy("product")))
    return g.select("product", "raw_unit", "unit", "n_rows", n_units.cast("bigint").alias("n_units_for_product"))


# ---------------------------------------------------------------- approximate variants


def approx_weekly_quantiles(located: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Weekly summary with approximate quartiles (each an observed price),
    exact counts and extremes."""
    q = F.percentile_approx("sale_price", [0.25, 0.5, 0.75], accuracy)
    g = located.groupBy("week", "state", "region", "product").agg(
        F.count(F.lit(1)).alias("n_observations"),
        q.alias("__q"),
        F.min("sale_price").alias("min_price"),
        F.max("sale_price").alias("max_price"),
    )
    return g.select(
        "week",
        "state",
        "region",
        "product",
        "n_observations",
        F.get("__q", 1).cast("decimal(10,3)").alias("median_price"),
        F.get("__q", 0).cast("decimal(10,3)").alias("p25_price"),
        F.get("__q", 2).cast("decimal(10,3)").alias("p75_price"),
        "min_price",
        "max_price",
    )


def approx_distinct_stations(located: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct stations per week, state and product."""
    return located.groupBy("week", "state", "product").agg(
        F.approx_count_distinct("tax_id", rsd).cast("double").alias("n_stations_est"),
        F.count(F.lit(1)).alias("n_observations"),
    )


def approx_brand_heavy_hitters(located: DataFrame, s: float = 0.10) -> DataFrame:
    """Brands with at least a share `s` of their region's observations.

    Counting (region, brand) pairs is a map-side combined aggregate whose
    output is bounded by the number of brands per region, so the shares are
    computed exactly at the cost of an approximate sketch.
    """
    g = located.groupBy("region", "brand").agg(F.count(F.lit(1)).alias("n"))
    share = (F.col("n") / F.sum("n").over(Window.partitionBy("region"))).cast("double")
    return g.withColumn("share_est", share).where(F.col("share_est") >= s).select("region", "brand", "share_est")


# ---------------------------------------------------------------- models of prices


def next_week_price_forecast(summary: DataFrame, history: int = 8) -> DataFrame:
    """Next week's median per state and product from a least-squares line
    through the last `history` observed weekly medians (the last median when
    fewer than two weeks exist)."""
    by_week = Window.partitionBy("state", "product").orderBy(F.col("week").desc())
    recent = summary.withColumn("__age", F.row_number().over(by_week)).where(F.col("__age") <= history)
    t = (F.datediff(F.col("week"), F.lit(TREND_ORIGIN).cast("date")) / F.lit(7.0)).cast("double")
    y = F.col("median_price").cast("double")
    fit = recent.groupBy("state", "product").agg(
        F.max("week").alias("last_week"),
        F.max_by("median_price", "week").alias("last_median"),
        F.count(F.lit(1)).alias("n_weeks_used"),
        F.regr_slope(y, t).alias("slope"),
        F.regr_intercept(y, t).alias("intercept"),
    )
    next_week = F.date_add(F.col("last_week"), 7)
    t_next = (F.datediff(next_week, F.lit(TREND_ORIGIN).cast("date")) / F.lit(7.0)).cast("double")
    forecast = F.coalesce(F.col("intercept") + F.col("slope") * t_next, F.col("last_median").cast("double"))
    return fit.select(
        "state",
        "product",
        "last_week",
        "last_median",
        next_week.alias("forecast_week"),
        F.round(forecast, 3).alias("forecast_median"),
        "n_weeks_used",
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("slope_per_week"),
    )


def price_anomaly_model(located: DataFrame, k: float = 3.0, min_history: int = 5) -> DataFrame:
    """Score every located observation against what its station usually
    charges for the product.

    The model is, per (station, product), the exact quartiles of its own
    prices; an observation is anomalous when it lies beyond k interquartile
    ranges outside them (a station's own fences, unlike the fixed plausible
    range). Stations with fewer than `min_history` observations of the
    product are scored against the state's weekly quartiles instead. An
    interquartile range below one cent counts as one cent.
    """

    def with_quartiles(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        """Add the count and quartiles of each row's group; NULL keys are a group too."""
        stats = located.groupBy(F.struct(*keys).alias("__key")).agg(F.count(F.lit(1)).alias("n"), *_quartile_columns())
        stats = stats.select("__key", F.struct("n", *_quartiles_out()).alias(name))
        return rows.withColumn("__key", F.struct(*keys)).join(stats, "__key").drop("__key")

    scored = with_quartiles(with_quartiles(located, "own", "tax_id", "product"), "market", "week", "state", "product")
    scored = scored.withColumn("usual", F.when(F.col("own.n") >= min_history, F.col("own")).otherwise(F.col("market")))
    low, typical, high = (F.col(f"usual.{c}") for c in ("p25_price", "median_price", "p75_price"))
    spread = F.greatest(high - low, F.lit(Decimal("0.010")))
    score = (F.col("sale_price") - typical).cast("double") / spread.cast("double")
    reach = F.lit(Decimal(str(k))) * spread
    return scored.select(
        "observation_id",
        "tax_id",
        "product",
        "observed_on",
        "sale_price",
        typical.alias("typical_price"),
        F.col("own.n").alias("n_history"),
        F.round(score, 4).alias("score"),
        ((F.col("sale_price") < low - reach) | (F.col("sale_price") > high + reach)).alias("is_anomaly"),
    )
