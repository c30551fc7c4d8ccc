"""Reports built on the price marts: competition, rebranding, a price index of
matched stations, unusual weekly moves, revisions and settling of the published
summary, the summary as documents, and outages of the source."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricemart.functions import columns as C
from pricemart.functions.columns import timestamp_ntz_literal
from pricemart.operators.dedup import desc_nulls_lowest
from pricemart.plans.models import OBSERVATION_KEY, SUMMARY_COLUMNS, WINNER_ORDER, is_valid

SUMMARY_KEY = ["week", "state", "product"]


def low_competition_screen(city_summary: DataFrame, summary: DataFrame, min_n: int = 5) -> DataFrame:
    """How often a city's stations charge nearly the same high price.

    A city's week counts with `min_n` observations or more. It is suspect when
    the city's interquartile range is less than half the state's and its median
    is above the state's. `longest_run` is the longest series of suspect weeks
    that follow each other without a gap."""
    state = summary.select(
        *[F.col(c).alias(f"s_{c}") for c in SUMMARY_KEY],
        F.col("median_price").alias("state_median"),
        (F.col("p75_price") - F.col("p25_price")).alias("state_iqr"),
    )
    same = (F.col("week") == F.col("s_week")) & (F.col("state") == F.col("s_state")) & F.col("product").eqNullSafe(F.col("s_product"))
    narrow = 2 * (F.col("p75_price") - F.col("p25_price")) < F.col("state_iqr")
    weeks = city_summary.where(F.col("n_observations") >= min_n).join(state, same)
    weeks = weeks.withColumn("suspect", (narrow & (F.col("median_price") > F.col("state_median"))).cast("int"))
    # Suspect weeks that follow each other share week - 7 * position.
    position = F.sum("suspect").over(Window.partitionBy("state", "city", "product").orderBy("week"))
    run = F.when(F.col("suspect") == 1, F.date_sub("week", (position * 7).cast("int")))
    runs = weeks.withColumn("run", run).groupBy("state", "city", "product", "run").agg(
        F.count("*").alias("n"), F.sum("suspect").alias("suspect")
    )
    return runs.groupBy("state", "city", "product").agg(
        F.sum("n").alias("n_weeks"),
        F.sum("suspect").alias("n_suspect"),
        (F.sum("suspect") / F.sum("n")).alias("suspect_share"),
        F.max("suspect").alias("longest_run"),
    )


def rebranding_price_effect(history: DataFrame, located: DataFrame, summary: DataFrame) -> DataFrame:
    """Mean difference to the market median before and after a change of brand,
    per pair of brands and product.

    `history` holds the brand runs of each station. Observations are summed per
    run and product first; a switch counts where two successive runs both have
    observations of the product."""
    market = summary.select(*[F.col(c).alias(f"s_{c}") for c in SUMMARY_KEY], F.col("median_price").alias("market_median"))
    same = (F.col("week") == F.col("s_week")) & (F.col("state") == F.col("s_state")) & F.col("product").eqNullSafe(F.col("s_product"))
    prices = located.select("tax_id", "observed_on", "week", "state", "product", "sale_price").join(market, same)
    by_start = Window.partitionBy("station").orderBy("valid_from")
    runs = history.select(F.col("tax_id").alias("station"), "valid_from", "valid_to", "brand").withColumn("run", F.row_number().over(by_start))
    within = (F.col("tax_id") == F.col("station")) & F.col("observed_on").between(F.col("valid_from"), F.col("valid_to"))
    per_run = prices.join(runs, within).groupBy("station", "product", "run", "brand").agg(
        F.count("*").alias("n"), F.sum(F.col("sale_price") - F.col("market_median")).alias("diff")
    )
    by_run = Window.partitionBy("station", "product").orderBy("run")
    after = F.lead(F.struct("run", "brand", "n", "diff")).over(by_run)
    switches = per_run.withColumn("after", after).where(F.col("after.run") == F.col("run") + 1)
    return switches.groupBy(F.col("brand").alias("old_brand"), F.col("after.brand").alias("new_brand"), "product").agg(
        F.count("*").alias("n_switches"),
        F.sum("n").alias("n_before"),
        F.sum("after.n").alias("n_after"),
        (F.sum("diff").cast("double") / F.sum("n")).alias("diff_before"),
        (F.sum("after.diff").cast("double") / F.sum("after.n")).alias("diff_after"),
    )


def matched_station_price_index(located: DataFrame) -> DataFrame:
    """A chained price index per state and product that compares each station
    with itself only.

    A week's `link` is the geometric mean of price against the previous surveyed
    week, over the stations priced in both; 1 where none is. Stations are summed
    up by the week they were last seen in, so weeks are matched without a join."""
    prices = located.groupBy("state", "product", "tax_id", "week").agg((F.sum("sale_price").cast("double") / F.count("*")).alias("price"))
    before = F.lag(F.struct("week", "price")).over(Window.partitionBy("state", "product", "tax_id").orderBy("week"))
    seen = prices.withColumn("before", before).groupBy("state", "product", "week", F.col("before.week").alias("last_week"))
    seen = seen.agg(F.count("*").alias("n"), F.sum(F.ln(F.col("price") / F.col("before.price"))).alias("logs"))
    weeks = seen.groupBy("state", "product", "week").agg(
        F.sum("n").alias("n_stations"), F.collect_list(F.struct("last_week", "n", "logs")).alias("seen")
    )
    by_week = Window.partitionBy("state", "product").orderBy("week")
    weeks = weeks.withColumn("previous", F.lag("week").over(by_week))
    weeks = weeks.withColumn("matched", F.get(F.filter("seen", lambda s: s["last_week"] == F.col("previous")), F.lit(0)))
    log_link = F.coalesce(F.col("matched.logs") / F.col("matched.n"), F.lit(0.0))
    return weeks.withColumn("log_link", log_link).select(
        "week",
        "state",
        "product",
        "n_stations",
        F.coalesce("matched.n", F.lit(0).cast("bigint")).alias("n_matched"),
        F.exp("log_link").alias("link"),
        (100 * F.exp(F.sum("log_link").over(by_week))).alias("price_index"),
    )


def atypical_weekly_moves(summary: DataFrame, min_history: int = 8) -> DataFrame:
    """Weekly changes beyond the interquartile fences of all earlier changes of
    the same state and product, and how many states moved out of line alike.

    Changes have four decimals and are taken as whole ten-thousandths, so that
    quartiles and fences are exact. A change with fewer than `min_history`
    before it isn't judged."""
    moves = summary.where("weekly_change IS NOT NULL").withColumn("move", F.round(F.col("weekly_change") * 10_000).cast("bigint"))
    earlier = Window.partitionBy("state", "product").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    moves = moves.withColumn("n", F.count("move").over(earlier)).withColumn("q", F.percentile("move", [0.25, 0.75]).over(earlier))
    p25, p75 = F.get("q", F.lit(0)), F.get("q", F.lit(1))
    moves = moves.where(F.col("n") >= min_history).withColumn("low", p25 - 1.5 * (p75 - p25)).withColumn("high", p75 + 1.5 * (p75 - p25))
    side = F.when(F.col("move") < F.col("low"), "low").when(F.col("move") > F.col("high"), "high")
    # Fences are whole eighths of a ten-thousandth.
    exact = lambda fence: ((F.col(fence) * 8).cast("bigint").cast("decimal(12,0)") * F.lit(Decimal("0.0000125"))).cast("decimal(20,7)")
    return moves.withColumn("side", side).where("side IS NOT NULL").select(
        *SUMMARY_KEY,
        "weekly_change",
        exact("low").alias("low_fence"),
        exact("high").alias("high_fence"),
        "side",
        F.count("*").over(Window.partitionBy("week", "product", "side")).alias("n_states"),
    )


def weekly_median_settling(staged: DataFrame) -> DataFrame:
    """How each weekly median changed from load to load, and when it last did.

    Every load time counts as a publication of the summary over all rows loaded
    until then. An observation's row holds from its load until a newer load of
    the same observation, so each load adds some prices to a week and takes
    others away. Only these counts per price are followed through the loads that
    touch the week; no summary is built again."""
    # Keys that can't be valid are left out first: they may gather many rows.
    rows = staged.where(F.col("observed_on").isNotNull() & (F.length("tax_id") == 14))
    newest_first = Window.partitionBy(*OBSERVATION_KEY).orderBy(*[desc_nulls_lowest(c) for c in WINNER_ORDER])
    rows = rows.withColumn("until", F.lag("ingested_at").over(newest_first))
    rows = rows.where(F.col("until").isNull() | (F.col("until") != F.col("ingested_at")))
    rows = rows.where(is_valid(rows) & F.col("state").isNotNull() & F.col("city").isNotNull())
    turns = F.array(F.struct(F.col("ingested_at").alias("at"), F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n")))
    turns = rows.select(C.week_start("observed_on").alias("week"), "state", "product", "sale_price", F.inline(turns)).where("at IS NOT NULL")
    turns = turns.groupBy(*SUMMARY_KEY, "sale_price", "at").agg(F.sum("n").alias("n"))
    loads = F.collect_set("at").over(Window.partitionBy(*SUMMARY_KEY))
    held = turns.withColumn("loads", loads).withColumn("load", F.explode(F.filter("loads", lambda load: load >= F.col("at"))))
    held = held.groupBy(*SUMMARY_KEY, "load", "sale_price").agg(F.sum("n").alias("n"))
    # Without any price left, the median is null.
    medians = held.groupBy(*SUMMARY_KEY, "load").agg(C.truncated_median(F.col("sale_price"), F.col("n")).alias("median"))
    before = F.lag(F.struct("median")).over(Window.partitionBy(*SUMMARY_KEY).orderBy("load"))
    changed = F.col("before").isNotNull() & ~F.col("median").eqNullSafe(F.col("before.median"))
    return medians.withColumn("before", before).groupBy(*SUMMARY_KEY).agg(
        F.min("load").alias("first_published"),
        F.min_by("median", "load").alias("first_median"),
        F.count_if(changed).alias("n_changes"),
        F.max(F.when(changed, F.col("load"))).alias("last_changed"),
        F.max_by("median", "load").alias("final_median"),
    )


def summary_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added to, removed from or revised in a published weekly summary."""
    rest = F.struct(*[c for c in SUMMARY_COLUMNS if c not in SUMMARY_KEY])
    sides = old.select(*SUMMARY_KEY, rest.alias("old")).unionByName(new.select(*SUMMARY_KEY, rest.alias("new")), allowMissingColumns=True)
    rows = sides.groupBy(*SUMMARY_KEY).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("revised")
    shown = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("n_observations", "median_price", "weekly_change") for side in ("old", "new")]
    return rows.where(~F.col("old").eqNullSafe(F.col("new"))).select(*SUMMARY_KEY, change.alias("change"), *shown)


def summary_feed(summary: DataFrame) -> DataFrame:
    """One record per state and product: its latest figures and its series of weeks."""
    week = F.struct("week", "median_price", "p25_price", "p75_price", "weekly_change", "region")
    rows = summary.groupBy("state", "product").agg(F.sort_array(F.collect_list(week)).alias("s"))
    latest = F.element_at("s", -1)
    return rows.select(
        "state",
        "product",
        latest["region"].alias("region"),
        latest["week"].alias("latest_week"),
        latest["median_price"].alias("latest_median"),
        latest["weekly_change"].alias("latest_change"),
        F.col("s.week").alias("weeks"),
        F.col("s.median_price").alias("medians"),
        F.col("s.p25_price").alias("p25s"),
        F.col("s.p75_price").alias("p75s"),
    )


def publish_feed(feed: DataFrame, path: str) -> None:
    """Write one JSON document per state with all its products, in place of
    the documents of the previous publication."""
    products = F.sort_array(F.collect_list(F.struct(*[c for c in feed.columns if c != "state"]))).alias("products")
    documents = feed.groupBy("state").agg(products).withColumn("folder", F.col("state"))
    documents.write.mode("overwrite").option("ignoreNullFields", False).partitionBy("folder").json(path)


def source_outages(bronze: DataFrame, now: dt.datetime, warn_days: int = 45, error_days: int = 120) -> DataFrame:
    """Every wait between two loads, or since the newest, of over `warn_days`
    days. `now` is a UTC time without zone. The window runs over distinct load
    times, one for each ingest."""
    loads = bronze.select(F.col("ingested_at").cast("timestamp_ntz").alias("last_load")).where("last_load IS NOT NULL").distinct()
    waits = loads.withColumn("ended_at", F.lead("last_load").over(Window.orderBy("last_load")))
    until = F.coalesce("ended_at", timestamp_ntz_literal(now))
    stale, failed = (F.col("last_load") + F.make_dt_interval(F.lit(days)) for days in (warn_days, error_days))
    return waits.where(until > stale).select(
        "last_load",
        stale.alias("stale_from"),
        F.when(until > failed, failed).alias("error_from"),
        "ended_at",
        F.when(until > failed, "error").otherwise("warn").alias("status"),
    )
