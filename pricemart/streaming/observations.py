"""Keep the validated observations, the weekly summary and the station
dimension current while bronze rows stream in.

Bronze rows arrive through a Structured Streaming file source in any order
and batch split. Each micro-batch is merged by `foreachBatch` into three tables
that switch to their new version together:

- `winners`: the current winning row of every observation with a date and a
  full tax id, valid or not (an invalid newer row must still displace an older valid one),
  sliced by week so a batch rewrites only the weeks it touches;
- `prices`: how often each valid price occurs per week, state and product. A
  batch adds the prices that won and takes away those they displaced, and
  exact quartiles follow from the counts on read;
- `stations`: latest attributes per station, refreshed from the rewritten
  weeks (see `_current_stations`).

The merge is "top one per key over stored rows plus batch rows". A batch that is
replayed after a stop finds its rows either all merged, and changes nothing, or
all missing; progress lives in the query's checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.functions import columns as C
from pricemart.operators.dedup import dedup_latest
from pricemart.operators.joins import attach_region
from pricemart.plans import models as M
from pricemart.sources.versions import Change, VersionedTables
from pricemart.tables import BRONZE_SCHEMA, checkpoint_root, stored

WINNERS, PRICES, STATIONS = "winners", "prices", "stations"
WINNER_COLUMNS = M.STAGED_COLUMNS + ["week"]


def _prices(winners: DataFrame, sign: int) -> DataFrame:
    """The valid prices of winners that have a location, counted with a sign."""
    located = winners.where(M.is_valid(winners) & F.col("state").isNotNull() & F.col("city").isNotNull())
    return M.price_counts(located).withColumn("n", F.col("n") * sign)


class ObservationStores:
    """The tables kept by the stream, and how a batch merges into them."""

    def __init__(self, spark: SparkSession, root: str, states: DataFrame):
        self.spark = spark
        self.states = states
        self.tables = VersionedTables(spark, root)

    # ------------------------------------------------------------ reads

    def winners(self) -> DataFrame:
        return self.tables.read(WINNERS)

    def validated(self) -> DataFrame:
        """The validated set: valid current winners with ids and margin flags."""
        return self._validated(self.winners())

    @staticmethod
    def _validated(winners: DataFrame) -> DataFrame:
        w = winners.select(*M.STAGED_COLUMNS)
        return M.with_validation_columns(w.where(M.is_valid(w))).select(*M.VALIDATED_COLUMNS)

    def weekly_summary(self) -> DataFrame:
        """The summary with the change against the previous observed week."""
        return M.summary_of_prices(attach_region(self.tables.read(PRICES), self.states))

    def stations(self) -> DataFrame:
        return self.tables.read(STATIONS)

    # ------------------------------------------------------------ merge

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(self.spark)
        staged = M.stage_observations(batch.select(*BRONZE_SCHEMA.fieldNames()))
        fresh = M.observation_winners(staged).withColumn("week", C.week_start("observed_on")).select(*WINNER_COLUMNS)
        before = self.tables.read(WINNERS)
        if before is None:
            # The first winners go straight to their weeks, from the tasks that found them.
            kept, weeks = self.tables.write(Change(WINNERS, fresh, by="week")), []
            if not kept.entries:
                return
            changes, stations = _prices(kept.rows, 1), M.dim_station(kept.rows.where(M.is_valid(kept.rows)))
        else:
            fresh = stored(fresh, "batch-winners")
            weeks = [r.week for r in fresh.select("week").distinct().collect()]
            if not weeks:
                return
            touched = F.coalesce(F.col("week").isin([w for w in weeks if w]), F.lit(None in weeks))
            key = F.struct(*M.OBSERVATION_KEY)
            keys = fresh.select(key.alias("__key"))
            old = before.where(touched).withColumn("__key", key)
            rivals = old.join(keys, "__key", "left_semi").drop("__key")
            winners = dedup_latest(rivals.unionByName(fresh), M.OBSERVATION_KEY, M.WINNER_ORDER).select(*WINNER_COLUMNS)
            merged = old.join(keys, "__key", "left_anti").drop("__key").unionByName(winners)
            kept = self.tables.write(Change(WINNERS, merged, by="week", emptied=weeks))
            changes = self.tables.read(PRICES).where(touched).unionByName(_prices(rivals, -1)).unionByName(_prices(winners, 1))
            changes = changes.groupBy("week", "state", "product", "sale_price").agg(F.sum("n").alias("n")).where("n != 0")
            stations = self._current_stations(kept.rows, before.where(~touched))
        self.tables.commit(
            kept,
            Change(PRICES, changes, by="week", emptied=weeks),
            Change(STATIONS, stations),
        )

    def _current_stations(self, merged: DataFrame, others: DataFrame) -> DataFrame:
        """The latest attributes of all stations after a batch, reading only the
        rewritten weeks in the common case.

        `merged` holds every current winner of the weeks the batch touched, and
        `others` those of all other weeks, so
        the touched stations are those with a row in it. For each of them:

        - no stored row: the best valid row of the touched weeks;
        - stored latest row in an untouched week: the later of that row and
          the best row of the touched weeks (different weeks never tie);
        - stored latest row in a touched week: the best row of the touched
          weeks if it is at least as late; otherwise the latest row was
          corrected away and only then are the station's stored winners read.
        """
        new_best = M.dim_station(merged.where(M.is_valid(merged)))
        cols = new_best.columns
        touched = merged.select("tax_id").distinct()
        weeks = merged.select(F.col("week").alias("__week")).distinct().withColumn("__touched", F.lit(True))
        stored = self.stations()
        mine = stored.join(touched, "tax_id", "left_semi")
        mine = mine.join(weeks, C.week_start("last_observed_on") == F.col("__week"), "left").select(
            *cols, F.coalesce(F.col("__touched"), F.lit(False)).alias("__latest_touched")
        )

        untouched = mine.where(~F.col("__latest_touched")).select(*cols)
        later_of_two = dedup_latest(
            untouched.unionByName(new_best.join(untouched.select("tax_id"), "tax_id", "left_semi")),
            ["tax_id"],
            ["last_observed_on"],
        )

        was_touched = mine.where(F.col("__latest_touched")).select(
            "tax_id", F.col("last_observed_on").alias("__stored_on")
        )
        candidates = was_touched.join(new_best, "tax_id", "left")
        still_latest = candidates.where(F.col("last_observed_on") >= F.col("__stored_on")).select(*cols)
        lost = (
            candidates.where(F.col("last_observed_on").isNull() | (F.col("last_observed_on") < F.col("__stored_on")))
            .select("tax_id")
            .checkpoint()
        )
        parts = [
            stored.join(touched, "tax_id", "left_anti").select(*cols),
            new_best.join(mine.select("tax_id"), "tax_id", "left_anti"),
            later_of_two.select(*cols),
            still_latest,
        ]
        if not lost.isEmpty():
            parts.append(M.dim_station(self._validated(others.unionByName(merged)).join(lost, "tax_id", "left_semi")).select(*cols))
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result


def run_observation_stream(
    spark: SparkSession,
    source_path: str,
    stores: ObservationStores,
    checkpoint_location: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every bronze file available under `source_path` and stop.

    Restarting with the same checkpoint location resumes after the last
    committed batch."""
    checkpoint_root(spark)
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_path)
    query = (
        stream.writeStream.foreachBatch(stores.merge_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
