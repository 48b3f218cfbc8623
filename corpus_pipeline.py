"""Prepare a document corpus for language-model training.

Toxic documents go first, then those that fail the quality rules, then all but
one of each group of near duplicates; the rest is packed into training windows.
Every stage takes the documents that the one before it kept. The first stage
numbers the rows, and later ones judge and remove rows by that number, since
ids may be missing or repeated.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.ngram_join import similar_texts
from clickmart.llm.packing import pack_documents
from clickmart.llm.quality_rules import judge_quality
from clickmart.llm.queries import tokenizer_definition
from clickmart.llm.text_arrays import use_text_batches
from clickmart.llm.toxicity import toxicity_score, train_toxicity
from clickmart.session import ensure_checkpoint_dir


#: Column with a row's number. Documents that come with a column of this name must hold different numbers in it;
#: the first stage replaces it.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with fixed row numbers: those they came with, or new ones."""
    if ROW in docs.columns:
        return docs
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.withColumn(ROW, F.monotonically_increasing_id()).checkpoint()


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row number is not in ``rejected``."""
    return docs.join(rejected.select(ROW), ROW, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.3, by a classifier trained on all labels of the source folder."""
    use_text_batches(spark)
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), model) < 0.3).withColumn(ROW, F.monotonically_increasing_id())


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed and adaptive quality rules."""
    docs = _numbered(docs)
    return _without(docs, judge_quality(docs, id_col=ROW).where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id, if any has an id."""
    use_text_batches(spark)
    docs = _numbered(docs)
    linked = similar_texts(docs, id_col=ROW).where("n_links > 0").join(docs.select(ROW, "doc_id"), ROW)
    first = linked.groupBy("class_id").agg(F.min_by(ROW, F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("_first"))
    return _without(docs, linked.join(first, "class_id").where(F.col(ROW) != F.col("_first")))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, packed into windows of 1,024 tokens."""
    use_text_batches(spark)
    return pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder; each result is written to the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
