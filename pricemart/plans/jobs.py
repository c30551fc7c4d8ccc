"""Runnable jobs: each takes a session and the folder of input tables and
returns the job's result as a DataFrame.

These are the entry points a scheduler or a notebook calls. They read the
tables, compose the library's models and operators, and leave execution to
Spark (nothing is collected unless a job has to decide what to write).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart import tables as TB
from pricemart.operators import quality as Q
from pricemart.operators.joins import attach_region
from pricemart.plans import analytics as A
from pricemart.plans import incremental as V
from pricemart.plans import ingest as I
from pricemart.plans import marts as P
from pricemart.plans import models as M
from pricemart.plans import reports as R
from pricemart.plans import withdrawal as W
from pricemart.sources import bronze as B
from pricemart.sources import landing as L
from pricemart.sources import quarantine as N
from pricemart.sources.versions import VersionedTables
from pricemart.streaming import landed as SL
from pricemart.streaming import observations as S


# ---------------------------------------------------------------- layers


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.stage_observations(TB.read_bronze_table(spark, tables_dir))


def validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.validate_observations(staged(spark, tables_dir))


def located(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.located_facts(validated(spark, tables_dir), TB.read_states(spark, tables_dir))


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.weekly_summary(located(spark, tables_dir))


# ---------------------------------------------------------------- models


def stage_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row typed and normalised."""
    return staged(spark, tables_dir)


def validate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid row per station, product and day, the newest load winning."""
    return validated(spark, tables_dir).select(*M.VALIDATED_COLUMNS)


def build_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension from the validated rows and the state lookup."""
    return M.dim_location(validated(spark, tables_dir), TB.read_states(spark, tables_dir))


def build_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension with one canonical unit per product."""
    return M.dim_product(validated(spark, tables_dir))


def build_dim_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dimension: latest attributes of every station."""
    return M.dim_station(validated(spark, tables_dir))


def build_fact_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price fact with location keys and margins."""
    return M.fact_price(validated(spark, tables_dir))


def build_weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly price summary per state and product, written as a table that
    is replaced in full, and read back."""
    path = TB.scratch_dir(spark, "weekly-summary")
    summary(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- analyses


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dim_station(validated(spark, tables_dir))


def city_weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly price summary per city and product."""
    return A.city_weekly_summary(located(spark, tables_dir))


def monthly_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price summary per state and product."""
    return A.monthly_state_summary(located(spark, tables_dir))


def distinct_stations_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stations surveyed per week, state and product."""
    return A.distinct_stations_weekly(located(spark, tables_dir))


def weekly_summary_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly medians at state, region and country level."""
    return A.weekly_summary_rollup(located(spark, tables_dir))


def regional_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most and least expensive region per week and product, and the gap."""
    return A.regional_price_gap(located(spark, tables_dir))


def ethanol_gasoline_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ethanol to gasoline price ratio per week and state."""
    return A.ethanol_gasoline_ratio(summary(spark, tables_dir))


def moving_median_4w(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-week moving average of weekly medians."""
    return A.moving_median_4w(summary(spark, tables_dir))


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly median against the same week a year earlier."""
    return A.year_over_year_change(summary(spark, tables_dir))


def weekly_change_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly median against exactly the previous calendar week."""
    return A.weekly_change_calendar(summary(spark, tables_dir))


def latest_summary_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest weekly summary rows."""
    return A.latest_summary_weeks(summary(spark, tables_dir))


def state_price_ranking_latest_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by median price in the latest week."""
    return A.state_price_ranking_latest_week(summary(spark, tables_dir))


def cheapest_stations_latest_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three cheapest stations per city and product in the latest week."""
    return A.cheapest_stations_latest_week(located_once(spark, tables_dir))


def price_dispersion_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with the widest price spread per week and product."""
    return A.price_dispersion_top_cities(A.city_weekly_summary(located(spark, tables_dir)))


def rising_price_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive rising weekly medians."""
    return A.rising_price_streaks(summary(spark, tables_dir))


def weekly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear trend of weekly medians per state and product."""
    return A.weekly_price_trend(summary(spark, tables_dir))


def located_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located facts materialised in the checkpoint directory, for jobs that
    read them twice (rows and their own group statistics): one scan and one
    deduplication shuffle instead of two."""
    return TB.stored(located(spark, tables_dir), "located")


def station_price_vs_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation against its state's weekly median."""
    loc = located_once(spark, tables_dir)
    return A.station_price_vs_market(loc, M.weekly_summary(loc))


def price_outliers_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations beyond the weekly interquartile fences."""
    loc = located_once(spark, tables_dir)
    return A.price_outliers_weekly(loc, M.weekly_summary(loc))


def station_price_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations' average position within their city's weekly prices."""
    return A.station_price_position(located_once(spark, tables_dir))


def chain_price_vs_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's (tax-id root) weekly median against its state's market median."""
    loc = located_once(spark, tables_dir)
    return A.chain_price_vs_market(loc, M.weekly_summary(loc))


def inspection_priority_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by their share of prices above the weekly upper fence."""
    loc = located_once(spark, tables_dir)
    return A.inspection_priority_by_city(loc, M.weekly_summary(loc))


def brand_price_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand medians against unbranded stations."""
    return A.brand_price_premium(located(spark, tables_dir))


def margin_by_brand_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margins by region, brand and product."""
    return A.margin_by_brand_region(located(spark, tables_dir))


def robust_weekly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly median after iterative outlier trimming."""
    return A.robust_weekly_median(located(spark, tables_dir))


def brand_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of stations per current brand and state."""
    return A.brand_share_by_state(stations(spark, tables_dir))


def station_groups_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations linked through shared addresses or company sites."""
    return A.station_groups_by_address(stations(spark, tables_dir))


def station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey coverage of each station."""
    return A.station_activity(validated(spark, tables_dir))


def stale_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations not surveyed in the last four weeks of data."""
    return A.stale_stations(validated(spark, tables_dir))


def station_groups_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches grouped by company root."""
    return A.station_groups_by_company(validated(spark, tables_dir))


def station_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade name changes of stations."""
    return A.station_name_changes(validated(spark, tables_dir))


def station_brand_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand validity intervals per station."""
    return A.station_brand_history(validated(spark, tables_dir))


def margin_coverage_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase-price coverage per source file."""
    return A.margin_coverage_by_file(validated(spark, tables_dir))


def exclusion_breakdown_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fate of each file's staged rows."""
    return A.exclusion_breakdown_by_file(staged(spark, tables_dir))


def tax_id_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax id spellings per file."""
    return A.tax_id_format_profile(TB.read_bronze_table(spark, tables_dir))


def within_file_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys one file reports with different prices."""
    return A.within_file_conflicts(staged(spark, tables_dir))


def price_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations re-published with a changed price."""
    return A.price_corrections(staged(spark, tables_dir))


def report_lag_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys each file reported first and their reporting lag."""
    return A.report_lag_by_file(staged(spark, tables_dir))


def file_overlap_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation keys shared by pairs of files."""
    return A.file_overlap_matrix(staged(spark, tables_dir))


def search_city_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accented city names that survived ingest."""
    return A.search_city_values(staged(spark, tables_dir))


def unit_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw unit spellings per product."""
    return A.unit_spelling_variants(TB.read_bronze_table(spark, tables_dir))


def approx_weekly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly summary with approximate quartiles."""
    return A.approx_weekly_quantiles(located(spark, tables_dir))


def approx_distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct stations per week, state and product."""
    return A.approx_distinct_stations(located(spark, tables_dir))


def approx_brand_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands holding a tenth or more of their region's observations."""
    return A.approx_brand_heavy_hitters(located(spark, tables_dir))


def next_week_price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's median forecast per state and product."""
    return A.next_week_price_forecast(summary(spark, tables_dir))


def price_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations scored against their station's usual prices."""
    return A.price_anomaly_model(located_once(spark, tables_dir))


def low_competition_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose stations charge nearly the same high price week after week."""
    loc = located_once(spark, tables_dir)
    return R.low_competition_screen(A.city_weekly_summary(loc), M.weekly_summary(loc))


def rebranding_price_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations' prices against the market before and after a change of brand."""
    TB.checkpoint_root(spark)
    valid = validated(spark, tables_dir).checkpoint()
    loc = M.located_facts(valid, TB.read_states(spark, tables_dir))
    return R.rebranding_price_effect(A.station_brand_history(valid), loc, M.weekly_summary(loc))


def matched_station_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price index per state and product that follows the same stations from week to week."""
    return R.matched_station_price_index(located(spark, tables_dir))


def atypical_weekly_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly price moves out of line with the state's own history."""
    return R.atypical_weekly_moves(summary(spark, tables_dir))


def weekly_median_settling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each weekly median changed as later files were loaded, and when it last did."""
    return R.weekly_median_settling(staged(spark, tables_dir))


def weekly_summary_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly summary as one record per state and product, also published
    as a JSON document per state."""
    TB.checkpoint_root(spark)
    feed = R.summary_feed(summary(spark, tables_dir)).checkpoint()
    R.publish_feed(feed, TB.scratch_dir(spark, "summary-feed"))
    return feed


def source_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods without a load for over 45 days, up to the present moment."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return R.source_outages(TB.read_bronze_table(spark, tables_dir), now)


# ---------------------------------------------------------------- landed files and ingest


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.read_table(spark, tables_dir, "landed_files")


def _run_time(spark: SparkSession, tables_dir: str):
    """The run's clock: the moment the newest landed file arrived, so reruns
    of a job over the same tables give the same result."""
    return _landed(spark, tables_dir).select(F.max("landed_at")).first()[0]


def _workspace(spark: SparkSession, tables_dir: str, label: str) -> tuple[str, str]:
    """A fresh bronze store and ledger on top of the given tables; bronze rows
    are read where they are."""
    ws = TB.scratch_dir(spark, label)
    bronze_path, ledger_path = f"{ws}/bronze", f"{ws}/ledger"
    B.open_bronze(spark, bronze_path, TB.table_path(tables_dir, "fuel_obs"))
    B.write_ledger(TB.read_table(spark, tables_dir, "ingest_ledger"), ledger_path)
    return bronze_path, ledger_path


def fingerprint_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 of each landed file's CSV (the extracted member for a ZIP)."""
    return L.with_fingerprint(L.extract_csv(_landed(spark, tables_dir))).select(
        "file_id", "file_name", "csv_name", "sha256", "csv_members"
    )


def detect_file_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding, byte-order mark and line ending of each landed CSV."""
    return L.inspect(L.extract_csv(_landed(spark, tables_dir))).select("file_id", "encoding", "has_bom", "line_ending")


def landed_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unknown and reordered headers of each landed CSV."""
    return L.header_check(L.inspect(L.extract_csv(_landed(spark, tables_dir))))


def parse_landed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every landed CSV, bound by header name."""
    return L.parse_rows(L.extract_csv(_landed(spark, tables_dir)))


def quarantine_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the landed files that a build would stop at or drop, with the
    reason; sound records go to a table of their own."""
    store = VersionedTables(spark, TB.scratch_dir(spark, "quarantine"))
    N.quarantine(L.extract_csv(_landed(spark, tables_dir)), store)
    return store.read(N.QUARANTINED)


def plan_changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load or skip decision of each landed file of the real mode."""
    inspected = L.with_fingerprint(L.extract_csv(_landed(spark, tables_dir)))
    ledger = TB.read_table(spark, tables_dir, "ingest_ledger")
    present = B.present_files(TB.read_bronze_table(spark, tables_dir))
    return I.plan_changed_files(inspected, ledger, present, "real", force=False)


def _ingest(spark: SparkSession, tables_dir: str, label: str, force: bool = False):
    bronze_path, ledger_path = _workspace(spark, tables_dir, label)
    result = I.ingest(
        spark, _landed(spark, tables_dir), bronze_path, ledger_path, "real", force, _run_time(spark, tables_dir)
    )
    return result, bronze_path, ledger_path


def ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after ingesting the real-mode landed files."""
    _, bronze_path, _ = _ingest(spark, tables_dir, "ingest")
    return B.read_bronze(spark, bronze_path)


def update_ingest_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after ingesting the real-mode landed files."""
    _, _, ledger_path = _ingest(spark, tables_dir, "ledger")
    return B.read_ledger(spark, ledger_path)


def ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file outcome of ingesting the real-mode landed files."""
    result, _, _ = _ingest(spark, tables_dir, "report")
    return result.report


def force_reload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after reloading every real-mode landed file."""
    _, bronze_path, _ = _ingest(spark, tables_dir, "force", force=True)
    return B.read_bronze(spark, bronze_path)


def switch_ingest_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after switching it to the real mode."""
    bronze_path, ledger_path = _workspace(spark, tables_dir, "switch")
    I.switch_mode(spark, bronze_path, ledger_path, "real")
    return B.read_bronze(spark, bronze_path)


def rerun_no_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of a second ingest over the same landed files: nothing loads."""
    result, bronze_path, ledger_path = _ingest(spark, tables_dir, "rerun")
    later = _run_time(spark, tables_dir) + dt.timedelta(days=1)
    second = I.ingest(spark, _landed(spark, tables_dir), bronze_path, ledger_path, "real", False, later)
    return second.report


def weekly_summary_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What ingesting the landed files changes in the weekly summary. Both
    summaries come from one pass over the observations, most of which they share."""
    done, bronze_path, _ = _ingest(spark, tables_dir, "revisions")
    loaded = [r.csv_name for r in done.plan.where(F.col("action") == "load").select("csv_name").collect()]
    kept = F.coalesce(~F.col("source_file").isin(loaded + done.removed_files), F.lit(True))
    before = staged(spark, tables_dir).withColumns({"old": F.lit(True), "new": kept})
    fresh = M.stage_observations(B.read_files(spark, bronze_path, loaded)).withColumns({"old": F.lit(False), "new": F.lit(True)})
    prices = TB.stored(M.price_counts_of_versions(before.unionByName(fresh), ["old", "new"]), "revised-prices")
    prices = attach_region(prices, TB.read_states(spark, tables_dir))
    old, new = (M.summary_of_prices(prices.where(F.col(v) > 0).withColumn("n", F.col(v))) for v in ("old", "new"))
    return R.summary_revisions(old, new)


def withdraw_source_file(spark: SparkSession, tables_dir: str, source_file: str | None = None) -> DataFrame:
    """Every price that changes when a source file, by default the newest, is
    taken back out of bronze, the ledger and the marts."""
    bronze_path, ledger_path = _workspace(spark, tables_dir, "withdraw")
    source_file = source_file or W.newest_file(B.read_bronze(spark, bronze_path))
    marts_path, states = TB.scratch_dir(spark, "withdraw-marts"), TB.read_states(spark, tables_dir)
    return W.withdraw_source_file(spark, bronze_path, ledger_path, marts_path, states, source_file).changes


# ---------------------------------------------------------------- checks and publication


def price_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price facts outside the plausible fuel price range."""
    return Q.price_range_violations(M.fact_price(validated(spark, tables_dir)))


def negative_margin_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning row when too many observations sell below purchase price."""
    return Q.negative_margin_share(validated(spark, tables_dir))


def exclusion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning row when validation drops too many staged rows."""
    s = staged(spark, tables_dir)
    return Q.exclusion_rate(s, M.validate_observations(s))


def check_source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of the newest bronze load, as of the newest landed file."""
    return Q.check_freshness(TB.read_bronze_table(spark, tables_dir), _run_time(spark, tables_dir))


def build_and_check_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check report of a full build over the bronze table; marts are published
    to a fresh folder when no error-level check fails."""
    target = TB.scratch_dir(spark, "marts")
    result = P.build_and_check_marts(
        spark, TB.read_bronze_table(spark, tables_dir), TB.read_states(spark, tables_dir), target
    )
    return result.report


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check report of the scheduled refresh: ingest the real-mode landed
    files, then build, check and publish from the refreshed bronze."""
    _, bronze_path, _ = _ingest(spark, tables_dir, "refresh")
    target = TB.scratch_dir(spark, "refresh-marts")
    result = P.build_and_check_marts(
        spark, B.read_bronze(spark, bronze_path), TB.read_states(spark, tables_dir), target
    )
    return result.report


# ---------------------------------------------------------------- streams


def _as_stream(tables_dir: str, name: str) -> str:
    """A table's path for a stream, which takes a single file only as a pattern."""
    return TB.table_path(tables_dir, f"[{name[0]}]{name[1:]}")


def _observation_stream(spark: SparkSession, tables_dir: str, label: str) -> S.ObservationStores:
    """Stream the files of the bronze table, where they are, into fresh stores."""
    ws = TB.scratch_dir(spark, label)
    stores = S.ObservationStores(spark, f"{ws}/stores", TB.read_states(spark, tables_dir))
    S.run_observation_stream(spark, _as_stream(tables_dir, "fuel_obs"), stores, f"{ws}/checkpoint")
    return stores


def stream_validated_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated set kept current by the bronze stream."""
    return _observation_stream(spark, tables_dir, "stream-validated").validated()


def stream_weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly summary kept current by the bronze stream."""
    return _observation_stream(spark, tables_dir, "stream-summary").weekly_summary()


def stream_station_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current station attributes kept by the bronze stream."""
    return _observation_stream(spark, tables_dir, "stream-stations").stations()


def stream_ingest_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after streaming the real-mode landed files in landing order."""
    bronze_path, ledger_path = _workspace(spark, tables_dir, "stream-ingest")
    I.switch_mode(spark, bronze_path, ledger_path, "real")
    ws = bronze_path.rsplit("/", 1)[0]
    loader = SL.LandedFileLoader(spark, bronze_path, ledger_path, "real")
    SL.run_landed_stream(spark, _as_stream(tables_dir, "landed_files"), loader, f"{ws}/checkpoint")
    return B.read_bronze(spark, bronze_path)


# ---------------------------------------------------------------- incremental maintenance


def _ingest_with_changes(spark: SparkSession, tables_dir: str, label: str, before):
    """Ingest into a fresh workspace; `before(bronze_path)` runs first. Returns all
    staged rows after the run, and the stations that changed files report on or did."""
    bronze_path, ledger_path = _workspace(spark, tables_dir, label)
    before(bronze_path)
    seen: dict = {}

    def capture(plan, other):
        loads = [r.csv_name for r in plan.where(F.col("action") == "load").select("csv_name").collect()]
        seen["loads"] = loads
        changed = set(loads) | set(other)
        old = M.stage_observations(B.read_files(spark, bronze_path, changed))
        seen["old"] = old.select("tax_id").distinct().checkpoint()

    I.ingest(
        spark, _landed(spark, tables_dir), bronze_path, ledger_path, "real", False, _run_time(spark, tables_dir), capture
    )
    staged_after = M.stage_observations(B.read_bronze(spark, bronze_path))
    new = M.stage_observations(B.read_files(spark, bronze_path, seen["loads"])).select("tax_id")
    return staged_after, seen["old"].unionByName(new).distinct().checkpoint()


def incremental_fact_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published price fact after merging one ingest's changes into it."""
    bronze_path, ledger_path = _workspace(spark, tables_dir, "fact-merge")
    fact_path = TB.scratch_dir(spark, "fact")
    V.publish_fact(M.stage_observations(B.read_bronze(spark, bronze_path)), fact_path)
    done = I.ingest(spark, _landed(spark, tables_dir), bronze_path, ledger_path, "real", False, _run_time(spark, tables_dir))
    loaded = [r.csv_name for r in done.plan.where(F.col("action") == "load").select("csv_name").collect()]
    V.merge_fact(spark, fact_path, bronze_path, loaded + done.removed_files)
    return V.read_fact(spark, fact_path)


def merge_station_brand_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored brand history after merging one ingest's changes into it."""
    holder: dict = {}

    def publish_first(bronze_path):
        holder["history"] = path = bronze_path.rsplit("/", 1)[0] + "/history"
        valid = M.validate_observations(M.stage_observations(B.read_bronze(spark, bronze_path)))
        V.publish_history(A.station_brand_history(valid), path)

    staged_after, stations_changed = _ingest_with_changes(spark, tables_dir, "history-merge", publish_first)
    V.merge_history(spark, holder["history"], staged_after, stations_changed)
    return V.read_history(spark, holder["history"])
