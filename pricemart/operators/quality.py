"""Data-quality checks.

Each check counts violating rows of a model; a check row reports
`(model, check, severity, failures, status)`. All checks of a build are one
union of one-row aggregates, so they run as a single Spark job over models
that are already materialised.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.functions.columns import round_half_away, timestamp_ntz_literal

ERROR = "error"
WARN = "warn"

REPORT_COLUMNS = ["model", "check", "severity", "failures", "status"]
REPORT_SCHEMA = "model string, check string, severity string, failures bigint, status string"


def _row(model: str, check: str, severity: str, failures: DataFrame) -> DataFrame:
    """A one-row check result from a one-row, one-column count."""
    n = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return failures.select(
        F.lit(model).alias("model"),
        F.lit(check).alias("check"),
        F.lit(severity).alias("severity"),
        n.alias("failures"),
        F.when(n == 0, F.lit("pass")).otherwise(F.lit(severity)).alias("status"),
    )


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows where `col` is NULL."""
    return df.where(F.col(col).isNull())


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of `col` seen more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def combination_violations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Tuples of `cols` seen more than once (NULLs group together)."""
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def accepted_values_violations(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside `values`, with their counts."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values)).groupBy(col).count()


def relationship_violations(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    p = parent.select(F.col(key).alias(col)).distinct()
    return child.where(F.col(col).isNotNull()).join(p, col, "left_anti")


def price_range_violations(fact: DataFrame, lo: float = 0.5, hi: float = 25.0) -> DataFrame:
    """Facts whose sale price lies strictly outside [lo, hi]."""
    price = F.col("sale_price")
    return fact.where((price < F.lit(Decimal(str(lo)))) | (price > F.lit(Decimal(str(hi))))).select(
        "observation_id", "product", "observed_on", "sale_price"
    )


def _share_alarm(num: Column, den: Column, limit: float) -> Column:
    return den.isNotNull() & (den > 0) & ((num.cast("double") / den.cast("double")) > F.lit(limit))


def negative_margin_share(validated: DataFrame, limit: float = 0.05) -> DataFrame:
    """One row when more than `limit` of the observations with a margin sell
    below purchase price; none otherwise (or when none has a margin)."""
    counts = validated.agg(
        F.count_if(F.col("has_margin")).alias("with_margin"),
        F.count_if(F.col("has_margin") & F.col("is_negative_margin")).alias("negative"),
    )
    share = round_half_away(F.col("negative").cast("double") / F.col("with_margin").cast("double"), 4)
    return counts.where(_share_alarm(F.col("negative"), F.col("with_margin"), limit)).select(
        "with_margin", "negative", share.alias("share")
    )


def exclusion_rate(staged: DataFrame, validated: DataFrame, limit: float = 0.05) -> DataFrame:
    """One row when validation drops more than `limit` of the staged rows
    (duplicates count as dropped); none otherwise or when nothing was staged."""
    s = staged.agg(F.count(F.lit(1)).alias("staged"))
    v = validated.agg(F.count(F.lit(1)).alias("valid"))
    counts = _side_by_side(s, v)
    excluded = F.col("staged") - F.col("valid")
    rate = round_half_away(excluded.cast("double") / F.col("staged").cast("double"), 4)
    return counts.where(_share_alarm(excluded, F.col("staged"), limit)).select(
        "staged", "valid", excluded.alias("excluded"), rate.alias("rate")
    )


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two one-row aggregates with different columns as one row, by a union
    and a global aggregate (no join)."""
    cols = a.columns + b.columns

    def padded(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("bigint").alias(c) for c in cols])

    return padded(a).unionByName(padded(b)).agg(*[F.max(c).alias(c) for c in cols])


def check_freshness(
    bronze: DataFrame, now: dt.datetime, warn_days: int = 45, error_days: int = 120
) -> DataFrame:
    """Age of the newest load against warn and error thresholds."""
    newest = bronze.agg(F.max("ingested_at").alias("newest_ingested_at"))
    age = F.timestamp_diff("SECOND", F.col("newest_ingested_at"), timestamp_ntz_literal(now))
    status = (
        F.when(F.col("age_seconds") > error_days * 86400, "error")
        .when(F.col("age_seconds") > warn_days * 86400, "warn")
        .otherwise("pass")
    )
    return newest.withColumn("age_seconds", age.cast("bigint")).withColumn("status", status)


def count_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One pass over `df` counting NULLs of each column (`failures_<col>`)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"failures_{c}") for c in cols])


def checks_from_nulls(model: str, counts: DataFrame, cols: Sequence[str]) -> list[DataFrame]:
    return [
        _row(model, f"not_null:{c}", ERROR, counts.select(F.col(f"failures_{c}").alias("failures"))) for c in cols
    ]


def check(model: str, name: str, violations: DataFrame, severity: str = ERROR) -> DataFrame:
    """A check row counting the rows of `violations`."""
    return _row(model, name, severity, count_of(violations))


def report(checks: Sequence[DataFrame]) -> DataFrame:
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select(*REPORT_COLUMNS)


def blocking(report_rows) -> list:
    """Error-level checks that failed; any of them blocks publication."""
    return [r for r in report_rows if r["severity"] == ERROR and r["failures"] > 0]
