"""Training-corpus pipeline: from raw documents to tokens.

Each stage takes all documents that the stage before it kept, written as
Parquet in between, so a lost executor costs a task and not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricemart.llm import queries
from pricemart.llm.common import stored
from pricemart.tables import read_table

STAGES = [
    ("quality", queries.keep_good_documents),
    ("exact_copies", queries.drop_exact_copies),
    ("near_copies", queries.drop_near_copies),
    ("mix", queries.mix_documents),
    ("tokens", queries.tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
