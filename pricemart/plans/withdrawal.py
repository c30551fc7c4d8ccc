"""Taking a faulty source file back out of bronze, the ledger and the marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricemart.functions import columns as C
from pricemart.operators.dedup import desc_nulls_lowest
from pricemart.plans import marts as P
from pricemart.plans import models as M
from pricemart.sources import bronze as B


@dataclass
class Withdrawal:
    changes: DataFrame
    build: P.BuildResult


def newest_file(bronze: DataFrame) -> str | None:
    """The source file loaded last; of several, the one with the greatest name."""
    return bronze.agg(F.max(F.struct("ingested_at", "source_file"))["source_file"]).first()[0]


def changed_facts(staged: DataFrame, source_file: str) -> DataFrame:
    """Every price fact that is gone, replaced or new once `source_file` has no rows.

    Only observations that the file reports are looked at. A fact is new where
    the file's row was invalid and hid an older valid one."""
    own = F.col("source_file") == source_file
    newest_first = Window.partitionBy(*M.GATHERED_KEY).orderBy(*[desc_nulls_lowest(c) for c in M.WINNER_ORDER])
    row = F.struct(M.is_valid(staged).alias("valid"), "sale_price", "source_file")
    rows = M.gather_observations(staged).select(
        *M.OBSERVATION_KEY,
        row.alias("old"),
        F.row_number().over(newest_first).alias("rank"),
        # The newest row of another file, which follows the file's own rows.
        F.first(F.when(~own, row), ignorenulls=True).over(newest_first.rowsBetween(0, Window.unboundedFollowing)).alias("new"),
    )
    # An observation whose winner is from another file stays as it is.
    lost = rows.where((F.col("rank") == 1) & (F.col("old.source_file") == source_file))
    facts = lost.select(
        C.surrogate_key(*M.OBSERVATION_KEY).alias("observation_id"),
        *M.OBSERVATION_KEY,
        *[F.when(F.col(f"{side}.valid"), F.col(side)).alias(side) for side in ("old", "new")],
    )
    key = ["observation_id", *M.OBSERVATION_KEY]
    return facts.where("old IS NOT NULL OR new IS NOT NULL").select(
        *key,
        F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("replaced").alias("outcome"),
        F.col("old.sale_price").alias("old_price"),
        F.col("new.sale_price").alias("new_price"),
        F.col("new.source_file").alias("new_source_file"),
    )


def withdraw_source_file(
    spark: SparkSession, bronze_path: str, ledger_path: str, marts_path: str, states: DataFrame, source_file: str
) -> Withdrawal:
    """Remove `source_file` from the marts, the ledger and bronze, and report
    every price fact this changes.

    The marts are published anew unless an error-level check fails; the earlier
    ones stay then. Without its ledger entries the file loads again once a
    corrected version lands. Its bronze rows go last, so a run that stopped
    anywhere can be repeated and reports the same changes."""
    bronze = B.read_bronze(spark, bronze_path)
    changes = changed_facts(M.stage_observations(bronze), source_file).checkpoint()
    build = P.build_and_check_marts(spark, bronze.where(F.col("source_file") != source_file), states, marts_path)
    B.write_ledger(B.read_ledger(spark, ledger_path).where(F.col("source_file") != source_file), ledger_path)
    B.empty_files(spark, bronze_path, [source_file])
    return Withdrawal(changes, build)
