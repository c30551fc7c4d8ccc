"""Loading the input tables and choosing where a job may write.

Input tables are Parquet files named `<table>.parquet` inside one folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw column names of a bronze row, in the order the survey publishes them,
# followed by the two lineage columns.
RAW_COLUMNS = [
    "region_code",
    "state",
    "city",
    "station_name",
    "tax_id",
    "street",
    "street_number",
    "complement",
    "district",
    "postcode",
    "product",
    "observed_on",
    "sale_price",
    "purchase_price",
    "unit",
    "brand",
]
LINEAGE_COLUMNS = ["source_file", "ingested_at"]

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("ingested_at", T.TimestampNTZType())]
)

STATES_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("mode", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sha256", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_bronze_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze observation rows (`fuel_obs`), columns in bronze order."""
    return read_table(spark, tables_dir, "fuel_obs").select(*BRONZE_SCHEMA.fieldNames())


def read_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state lookup (`state_lookup`)."""
    return read_table(spark, tables_dir, "state_lookup").select("state", "state_name", "region")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Uses the session's checkpoint directory. Only a local session without one
    gets a temporary folder; on a cluster that would be a folder that other
    machines can't see, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricemart-checkpoints-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/pricemart-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written to the shared checkpoint folder and read back, so later
    steps neither recompute it nor depend on the executors that made it. They
    read only the columns they use."""
    path = scratch_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
