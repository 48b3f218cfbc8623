"""Corpus operators applied to the tables of a source folder.

Every function takes ``(spark, source_folder)``, runs its operator over the
whole table with production settings, and returns one row per input row (or
per piece or match, as its docstring says). Models learn from a share of the
documents fixed by a checksum of their id, so that the others measure them;
``held_out`` marks those.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.bpe import decode_ids, encode_text
from clickmart.llm.centroid_clusters import cluster_vectors
from clickmart.llm.embedding_dedup import similar_embeddings
from clickmart.llm.html_extraction import extract_text
from clickmart.llm.importance_resampling import resample_documents
from clickmart.llm.language_id import predict_language, train_languages
from clickmart.llm.license_scan import scan_licenses
from clickmart.llm.lm_scoring import score_texts
from clickmart.llm.ngram_join import similar_texts
from clickmart.llm.packing import pack_documents
from clickmart.llm.personal_data import personal_data
from clickmart.llm.quality_rules import judge_quality
from clickmart.llm.text_arrays import use_text_batches
from clickmart.llm.toxicity import toxicity_score, train_toxicity


def _table(spark: SparkSession, source_folder: str, name: str) -> DataFrame:
    use_text_batches(spark)
    return spark.read.parquet(f"{source_folder}/{name}.parquet")


def _checksum(parts: int) -> Column:
    """Which of ``parts`` shares of the documents a row belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_toxicity(spark: SparkSession, source_folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches 0.3."""
    documents, labels = _table(spark, source_folder, "documents"), _table(spark, source_folder, "labels")
    model = train_toxicity(documents, labels.where(_checksum(4) != 2))
    scored = documents.select("doc_id", (_checksum(4) == 2).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_token_ids(spark: SparkSession, source_folder: str) -> DataFrame:
    """Number and digest of every document's word-level token ids, and digest of the text decoded from them."""
    definition = tokenizer_definition("word_bpe_49k.json")
    encoded = _table(spark, source_folder, "documents").select("doc_id", encode_text(F.col("text"), definition).alias("ids"))
    return encoded.withColumn("decoded", decode_ids(F.col("ids"), definition)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_windows(spark: SparkSession, source_folder: str) -> DataFrame:
    """Every document cut and packed into windows of 1,024 tokens: one row per piece."""
    pieces = pack_documents(_table(spark, source_folder, "documents"), tokenizer_definition("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, source_folder: str) -> DataFrame:
    """Main language of every document, with its share of the words."""
    documents = _table(spark, source_folder, "documents")
    model = train_languages(documents.where(_checksum(3) != 1))
    found = documents.select("doc_id", (_checksum(3) == 1).alias("held_out"), predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, source_folder: str) -> DataFrame:
    """Quality measures of every document, and whether it passes the fixed and the adaptive rules."""
    return judge_quality(_table(spark, source_folder, "documents"))


def similar_documents(spark: SparkSession, source_folder: str) -> DataFrame:
    """Class of near-duplicate documents and number of links, for every document."""
    return similar_texts(_table(spark, source_folder, "documents"))


def document_scores(spark: SparkSession, source_folder: str) -> DataFrame:
    """Log-probability of every document under the attention model and under plain word frequencies."""
    documents = _table(spark, source_folder, "documents")
    scored = score_texts(documents, _checksum(10) != 0, tokenizer_definition("byte_bpe_multi_50k.tiktoken"))
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, source_folder, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_licenses(spark: SparkSession, source_folder: str) -> DataFrame:
    """License notices found in documents: one row per document and license."""
    return scan_licenses(_table(spark, source_folder, "documents"))


def similar_vectors(spark: SparkSession, source_folder: str) -> DataFrame:
    """Links, component and the vector to keep, for every embedding."""
    return similar_embeddings(_table(spark, source_folder, "embeddings"))


def document_personal_data(spark: SparkSession, source_folder: str) -> DataFrame:
    """Personal data in every document: counts per kind and digest of what is written plainly, and the spans of all of it."""
    found = _table(spark, source_folder, "documents").select("doc_id", personal_data(F.col("text")).alias("spans"))
    found = found.withColumn("plain", F.filter("spans", lambda span: ~span["disguised"]))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed("plain"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def vector_clusters(spark: SparkSession, source_folder: str) -> DataFrame:
    """Cluster of every embedding with its distance, the spread of its cluster and a digest of its centroid."""
    found = cluster_vectors(_table(spark, source_folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def resampled_documents(spark: SparkSession, source_folder: str) -> DataFrame:
    """Weight of every document as a stand-in for benchmark texts, and the rank of those drawn."""
    return resample_documents(_table(spark, source_folder, "documents"), _table(spark, source_folder, "benchmark"))
