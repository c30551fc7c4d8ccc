"""Continuous ingest: landed files of one mode are loaded into bronze as they
arrive, with the batch rules of `pricemart.plans.ingest`.

Each micro-batch is planned against the ledger as it stands: for every CSV
name, versions are taken in landing order, a version loads when its bytes
differ from the previous version (the ledger's for the first) or when bronze
has no rows for it, and only the last loading version is written, with its
landing time as load time. The ledger is saved after the batch's rows, so a
replayed batch finds every file unchanged and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricemart.plans import ingest as I
from pricemart.sources import bronze as B
from pricemart.tables import checkpoint_root

LANDED_SCHEMA = "file_id bigint, mode string, file_name string, landed_at timestamp_ntz, content binary"


class LandedFileLoader:
    def __init__(self, spark: SparkSession, bronze_path: str, ledger_path: str, mode: str = "real"):
        self.spark = spark
        self.bronze_path = bronze_path
        self.ledger_path = ledger_path
        self.mode = mode

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(self.spark)
        landed = batch.where(F.col("mode") == self.mode)
        if landed.isEmpty():
            return
        extracted = I.extract_checked(landed, self.mode)
        ledger = B.read_ledger(self.spark, self.ledger_path).checkpoint()
        entries = (
            ledger.where(F.col("mode") == self.mode)
            .select(F.col("source_file").alias("csv_name"), F.col("sha256").alias("__ledger_sha"))
            .dropDuplicates()
        )
        present = (
            B.present_files(B.read_bronze(self.spark, self.bronze_path))
            .select(F.col("source_file").alias("csv_name"))
            .withColumn("__present", F.lit(True))
        )
        order = Window.partitionBy("csv_name").orderBy("landed_at", "file_id")
        versions = (
            extracted.join(entries, "csv_name", "left")
            .join(present, "csv_name", "left")
            .withColumn("__first", F.row_number().over(order) == 1)
            .withColumn("__prev", F.lag("sha256").over(order))
        )
        loads = F.when(
            F.col("__first"),
            F.col("__ledger_sha").isNull() | (F.col("__ledger_sha") != F.col("sha256")) | F.col("__present").isNull(),
        ).otherwise(F.col("__prev") != F.col("sha256"))
        versions = versions.withColumn("__load", loads).checkpoint()
        last_load = Window.partitionBy("csv_name").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
        to_load = (
            versions.where("__load")
            .withColumn("__rank", F.row_number().over(last_load))
            .where(F.col("__rank") == 1)
            .select(*extracted.columns)
        )
        if not to_load.isEmpty():
            I.load_files(self.spark, to_load, self.bronze_path, None)
        latest = versions.withColumn("__rank", F.row_number().over(last_load)).where(F.col("__rank") == 1)
        B.write_ledger(B.updated_ledger(ledger, latest.select("csv_name", "sha256"), self.mode), self.ledger_path)


def run_landed_stream(
    spark: SparkSession,
    source_path: str,
    loader: LandedFileLoader,
    checkpoint_location: str,
    files_per_batch: int | None = None,
) -> None:
    """Load every landed file available under `source_path` and stop;
    restarting with the same checkpoint location resumes where it stopped."""
    checkpoint_root(spark)
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(source_path)
        .writeStream.foreachBatch(loader.merge_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
