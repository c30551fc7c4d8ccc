"""Operators run where executors have the third-party libraries but not this package."""

import os
import subprocess
import sys

import pricemart

SCRIPT = """
import sys
sys.path.append(sys.argv[1])  # for this process alone, not for the workers it starts
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pricemart.llm import common, ngram_trie, secret_scan, sentencepiece_codec, token_counts

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()

def missing(batches):
    import importlib.util
    for batch in batches:
        assert importlib.util.find_spec("pricemart") is None
        yield batch

docs = spark.createDataFrame([(1, "two words"), (2, None), (3, "two words")], "doc_id bigint, text string").repartition(2)
docs.mapInArrow(missing, docs.schema).count()
codes = sentencepiece_codec.encode_documents(docs, common.tokenizer_file("piece_bpe_32k.model"))
assert codes.where("restored").count() == 3
assert token_counts.count_tokens(docs, common.tokenizer_file("word_bpe_49k.json").decode()).where("n_tokens > 0").count() == 2
assert secret_scan.scan_secrets(docs).count() == 3
assert ngram_trie.score_documents(docs, F.lit(False)).count() == 3
print("all ran")
"""


def test_workers_do_not_need_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(pricemart.__file__))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=300)
    assert done.stdout.endswith("all ran\n"), done.stderr[-3000:]
