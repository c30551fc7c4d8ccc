"""Each text operator applied to whole tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricemart.llm import (
    common,
    compression_quality,
    content_sort,
    license_scan,
    line_templates,
    merkle_manifest,
    mixing,
    near_duplicates,
    ngram_trie,
    secret_scan,
    sentencepiece_codec,
    token_counts,
    vector_codes,
)
from pricemart.llm import exact_topk as topk
from pricemart.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
MAX_TOKENS = 2048


def sentencepiece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece tokens, and whether they decode to its text."""
    docs = read_table(spark, tables_dir, "documents")
    return sentencepiece_codec.encode_documents(docs, common.tokenizer_file(PIECE_MODEL))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four of five labelled folds."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    scored = compression_quality.score_quality(docs, model)
    held_out = common.id_fold(F.col("id")) == 0
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", predicted.alias("predicted"))


def quality_model(docs: DataFrame, labels: DataFrame) -> compression_quality.CompressionModel:
    """Fit on a bounded sample of labelled documents outside the held-out fold."""
    known = labels.where((common.id_fold(F.col("doc_id")) != 0) & F.col("quality").isin(0, 1))
    known = known.select("doc_id", F.col("quality").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id", "good")
    sample = known.limit(compression_quality.SAMPLE_ROWS).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    return compression_quality.fit_compression_model(texts)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner-product matches of every hundredth vector, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return topk.exact_topk(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"), carry=("doc_id",))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    tokenizer = common.tokenizer_file(WORD_TOKENIZER).decode()
    counts = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are identical but for the case of A-Z, and the one kept."""
    found = content_sort.exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject, all columns."""
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    return compression_quality.keep_quality(docs, model, QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of exact copies, all columns."""
    return content_sort.drop_exact_duplicates(docs)


def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the weighted mix of their sources takes them."""
    return mixing.mixed_documents(docs)


def tokenize_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed documents as SentencePiece tokens."""
    return sentencepiece_codec.encode_documents(docs, common.tokenizer_file(PIECE_MODEL), carry=("doc_id", "source"))


def near_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", kept.alias("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, shingle=5, percent=80)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in different texts."""
    return line_templates.drop_recurring_lines(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model of four of five folds."""
    held_out = common.id_fold(F.col("doc_id")) == 1
    return ngram_trie.score_documents(read_table(spark, tables_dir, "documents"), held_out).withColumnRenamed("id", "doc_id")


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether the manifest tells
    that line breaks were lost in half of the documents."""
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    now = F.when(damaged, merkle_manifest.row_digest(*others, F.replace(F.col("text"), F.lit("\n"), F.lit(""))))
    found = merkle_manifest.manifest(read_table(spark, tables_dir, "documents"), carry=("doc_id", now.alias("now")))
    folded = merkle_manifest.fold(F.coalesce("row.now", "leaf"), F.col("proof"))
    found = found.select("row.doc_id", "leaf", "subroot", "root", merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four bytes, its error, and the error of all vectors with its label."""
    found, codebooks = vector_codes.fit_codes(read_table(spark, tables_dir, "embeddings"), carry=("vec_id", "label"))
    found = found.withColumn("labelled", F.struct("row.label"))
    by_label = common.stored(found.groupBy("labelled").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    return found.join(by_label, "labelled").select("row.vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", digest)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets: counts of the fixed patterns, their digest, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    patterns = (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)
    of_kind = lambda *kinds: F.filter("findings", lambda f: f["kind"].isin(*kinds))
    spans = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in patterns]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(spans(of_kind(*patterns)), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))
