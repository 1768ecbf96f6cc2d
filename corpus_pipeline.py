"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and pack.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is written as Parquet and read
again for the next.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.llm import contamination, near_duplicates, packing, personal_data, quality
from blightwatch.llm.queries import read
from blightwatch.plans.output import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rates below one half."""
    labels = read(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality.train_quality_model(docs, labels).score(F.col("text").cast("string")) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and repeated rows once."""
    groups = near_duplicates.near_duplicate_components(spark, docs)
    dropped = groups.where("NOT kept").select("doc_id", "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("own"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return rows.join(dropped, ["doc_id", "text_hash"], "left_anti").dropDuplicates(["doc_id", "text_hash"]).select("own.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that share a phrase of ten words, or a whole shorter item, with the benchmark."""
    found = contamination.phrase_matches(spark, docs, read(spark, base_dir, "benchmark"))
    return found.where(F.size("hit_positions") == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    text = personal_data.learn_span_model(docs).redact(F.col("text").cast("string"))
    redacted = docs.withColumn("text", text)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the texts and place them in training sequences."""
    return packing.pack_documents(spark, docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("contamination", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
