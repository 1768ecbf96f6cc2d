"""Corpus jobs: each applies one operator to a stored table and returns its result.

Every job has the form ``job(spark, base_dir) -> DataFrame`` and reads whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.functions.evaluation import evaluate_once
from blightwatch.llm import contamination, licenses, near_duplicates, packing, quality, repeated_passages, resampling, sharding, top_k, url_filter
from blightwatch.llm import personal_data as personal
from blightwatch.sources.tables import table_path


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One stored corpus table."""
    return spark.read.parquet(table_path(base_dir, table))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by a word-pair similarity of at least 0.8, and the one to keep of each."""
    return near_duplicates.near_duplicate_components(spark, read(spark, base_dir, "documents"), width=2)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is benchmark text: words inside shared ten-word phrases, the items they
    come from, and the items of which a phrase stands there reordered or slightly changed."""
    docs, items = read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark")
    found = contamination.phrase_matches(spark, docs, items, slack=contamination.SLACK)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_positions") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def held_out() -> Column:
    """Documents never learned from: every third one by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two thirds of the ids."""
    docs = read(spark, base_dir, "documents")
    labels = read(spark, base_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    model = quality.train_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens, placed in training sequences of 2048."""
    return packing.pack_documents(spark, read(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches, among all embeddings, of every hundredth embedding."""
    vectors = read(spark, base_dir, "embeddings")
    return top_k.top_k(spark, vectors, vectors.where("vec_id % 100 = 0"), k=10)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts of exact matches, their digest, and all spans found."""
    docs = read(spark, base_dir, "documents")
    found = docs.select("doc_id", personal.learn_span_model(docs).spans(F.col("text").cast("string")).alias("spans"))
    exact = F.filter("spans", lambda s: s.exact)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.exact & (s.kind == kind))).cast("long").alias(f"n_{kind}")
    found = evaluate_once(found, "spans")
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.scan_licenses(read(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size, equal texts next to each other."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sizes = read(spark, base_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    sharded = sharding.shard_rows(spark, sizes, 16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to crawl each page's URL: by rule, or else by what the ruled URLs teach."""
    return url_filter.judge_urls(spark, read(spark, base_dir, "pages"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each document resembles the benchmark texts, and a quarter of the documents drawn by that."""
    return resampling.resample(spark, read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document an earlier one has in a passage of 13 or more, and a digest of the rest."""
    cleaned = repeated_passages.remove_repeated_passages(spark, read(spark, base_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, gap: n + gap.end - gap.start)
    return cleaned.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
