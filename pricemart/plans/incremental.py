"""Incremental maintenance of published tables after an ingest.

Neither the price fact nor the brand history is rebuilt in full:

- the fact is sliced by month of observation. Beside it stands a small table of
  the months that each source file has observations in. It tells which months
  changed files touch, and which other files report on these months; only those
  files' rows are read, and only those months are written;
- the brand history is sliced by a hash bucket of the station, and a
  touched station's history is recomputed from all its validated rows.

All rewritten slices replace the old ones at once, so no observation id appears
twice in the table at any point, and a merge that stops leaves it as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.plans import analytics as A
from pricemart.plans import models as M
from pricemart.sources import bronze as B
from pricemart.sources.versions import Change, VersionedTables
from pricemart.tables import checkpoint_root, stored

FACT, PERIODS, HISTORY = "fact_price", "file_periods", "brand_history"

HISTORY_BUCKETS = 64


def _month(col: str = "observed_on") -> Column:
    return F.trunc(F.col(col), "month")


# ---------------------------------------------------------------- price fact


def file_periods(staged: DataFrame) -> DataFrame:
    """The months that each source file has observations in."""
    dated = staged.where(F.col("observed_on").isNotNull())
    return dated.select("source_file", _month().alias("observed_month")).distinct()


def _monthly_fact(staged: DataFrame) -> Change:
    fact = M.fact_price(M.validate_observations(staged))
    return Change(FACT, fact.withColumn("observed_month", _month()), by="observed_month")


def publish_fact(staged: DataFrame, path: str) -> None:
    """Write the price fact of all staged rows in full, and the months of their files."""
    VersionedTables(staged.sparkSession, path).commit(_monthly_fact(staged), Change(PERIODS, file_periods(staged)))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTables(spark, path).read(FACT).select(*M.FACT_COLUMNS)


def merge_fact(spark: SparkSession, path: str, bronze_path: str, changed_files: Iterable[str]) -> list[dt.date]:
    """Bring the fact in line with bronze after `changed_files` were loaded,
    replaced or emptied; returns the months written.

    The day is part of the observation key, so a month's facts follow from the
    rows of that month alone."""
    checkpoint_root(spark)
    store = VersionedTables(spark, path)
    changed = sorted(set(changed_files))
    own = F.col("source_file").isin(changed)
    before = store.read(PERIODS)
    now = file_periods(M.stage_observations(B.read_files(spark, bronze_path, changed)))
    periods = before.where(~own).unionByName(now).checkpoint()
    touched = before.where(own).unionByName(periods.where(own)).select("observed_month").distinct()
    months = sorted(r.observed_month for r in touched.collect())
    if months:
        files = periods.where(F.col("observed_month").isin(months)).select("source_file").distinct()
        rows = M.stage_observations(B.read_files(spark, bronze_path, [r.source_file for r in files.collect()]))
        fact = _monthly_fact(rows.where(_month().isin(months)))
        fact.emptied = months
        store.commit(fact, Change(PERIODS, periods))
    return months


# ---------------------------------------------------------------- brand history


def _bucket(col: str = "tax_id") -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(HISTORY_BUCKETS)).cast("int")


HISTORY_COLUMNS = ["tax_id", "valid_from", "brand", "valid_to", "n_days", "is_current"]


def publish_history(history: DataFrame, path: str) -> None:
    VersionedTables(history.sparkSession, path).commit(Change(HISTORY, history.withColumn("bucket", _bucket()), by="bucket"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTables(spark, path).read(HISTORY).select(*HISTORY_COLUMNS)


def merge_history(spark: SparkSession, path: str, staged: DataFrame, changed_stations: DataFrame) -> None:
    """Recompute the brand runs of changed stations from all their validated
    rows and replace their rows in the stored history; runs may be extended,
    split, closed or opened.

    An ingest may change most stations. So stations are picked from the
    validated rows, of which three columns are left, and not from the staged
    ones, which a join would shuffle whole.
    """
    stations = changed_stations.select("tax_id").distinct()
    brands = stored(M.validate_observations(staged).select("tax_id", "observed_on", "brand"), "station-brands")
    fresh = A.station_brand_history(brands.join(stations, "tax_id", "left_semi")).withColumn("bucket", _bucket())
    buckets = stations.select(_bucket().alias("bucket")).distinct()
    store = VersionedTables(spark, path)
    old = store.read(HISTORY).join(buckets, "bucket", "left_semi")
    kept = old.join(stations, "tax_id", "left_anti")
    new = kept.unionByName(fresh.select(*kept.columns))
    store.commit(Change(HISTORY, new, by="bucket", emptied=[r.bucket for r in buckets.collect()]))
