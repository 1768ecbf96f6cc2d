"""Audit replicas of web archives: hash trees over records, compared from the root down.

Records are hashed where they lie.  Ranges of offsets, each FANOUT times as long as the level below,
are hashed over their parts in order, up to one root for each archive file.  Two replicas agree if their
roots do; otherwise only the branches that differ are followed, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightwatch.plans.output import stored
from blightwatch.session import fresh_path

# Bytes in the lowest range, and ranges in each range above.
RANGE_BYTES = 1 << 20
FANOUT = 16


def warc_record(url: Column, payload: Column) -> Column:
    """One WARC 1.1 resource record as bytes; a NULL payload is empty."""
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit("WARC-Type: resource"), F.concat(F.lit("WARC-Target-URI: "), F.coalesce(url, F.lit(""))), F.lit("Content-Type: text/html"), F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")), F.lit("\r\n"))
    return F.concat(head.cast("binary"), body, F.lit(b"\r\n\r\n"))


def archive_records(pages: DataFrame, pages_each: int = 2_000) -> DataFrame:
    """Lay pages (page_id, url, html) out in archive files: archive, offset, record_id, record.

    An archive holds the pages of one stretch of ``pages_each`` ids.  Pages without an id are dealt by their
    content over archives -1, -2 and so on, of about ``pages_each`` pages each; copies of a page stay together.
    """
    loose = pages.where("page_id IS NULL").count() // pages_each + 1
    dealt = -1 - F.pmod(F.xxhash64("url", "html"), F.lit(loose))
    archive = F.coalesce(F.floor(F.col("page_id") / pages_each), dealt).cast("long")
    rows = pages.select(archive.alias("archive"), F.col("page_id").alias("record_id"), warc_record(F.col("url"), F.col("html")).alias("record"))
    size = F.octet_length("record").cast("long")
    order = Window.partitionBy("archive").orderBy("record_id", F.xxhash64("record"))
    return rows.select("archive", (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size).alias("offset"), "record_id", "record")


def hash_tree(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Write the tree over records (archive, offset, record): level, archive, node, hash.

    At level 0 a node is a record's offset; above, it numbers a range of offsets.  The highest level has
    node 0 alone.  Rows that repeat an offset are hashed together, so that an extra copy shows.
    """
    path = fresh_path(spark, "hash-tree")
    hashed = records.select("archive", F.col("offset").alias("node"), F.sha2(F.coalesce(F.col("record"), F.lit(b"")), 256).alias("hash"))
    copies = hashed.groupBy("archive", "node").agg(F.min("hash").alias("hash"), F.max("hash").alias("last"), F.count("*").alias("n"))
    leaves = copies.select("archive", "node", F.when(F.col("n") == 1, F.col("hash")).otherwise(F.sha2(F.concat_ws(" ", "hash", "last", F.col("n").cast("string")).cast("binary"), 256)).alias("hash"))
    level, width = 0, RANGE_BYTES
    leaves.write.parquet(f"{path}/level=0")
    while True:
        below = spark.read.parquet(f"{path}/level={level}")
        parts = below.groupBy("archive", F.floor(F.col("node") / width).alias("up")).agg(F.array_sort(F.collect_list(F.struct("node", "hash"))).alias("parts"))
        # a part's place is hashed with it, so a record that moved shows too
        text = F.array_join(F.transform("parts", lambda p: F.concat_ws(":", p.node.cast("string"), p.hash)), ",")
        level, width = level + 1, FANOUT
        parts.select("archive", F.col("up").alias("node"), F.sha2(text.cast("binary"), 256).alias("hash")).write.parquet(f"{path}/level={level}")
        if not spark.read.parquet(f"{path}/level={level}").where("node > 0").limit(1).count():
            return spark.read.parquet(path)


def differences(spark: SparkSession, tree: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two hash trees: archive, offset, finding.

    finding is changed, missing (from the replica) or extra.  Records whose archive is NULL are compared
    as one archive.  Equal trees give no rows.
    """
    tops = [t.agg(F.coalesce(F.max("level"), F.lit(0))).first()[0] for t in (tree, replica)]
    branches = None
    for level in range(max(tops), -1, -1):
        sides = []
        for name, side in (("ours", tree), ("theirs", replica)):
            nodes = side.where(F.col("level") == level).select(F.coalesce("archive", F.lit(-(1 << 62))).alias("archive"), "node", F.col("hash").alias(name))
            if branches is not None:
                up = F.floor(F.col("node") / (FANOUT if level else RANGE_BYTES)).alias("up")
                nodes = nodes.select("*", up).join(branches, ["archive", "up"], "left_semi").drop("up")
            sides.append(nodes)
        differing = sides[0].join(sides[1], ["archive", "node"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        differing = stored(spark, differing, "differing")
        # above the lower of two roots only one tree has nodes, so every branch must be followed from there
        branches = None if level > min(tops) else differing.select("archive", F.col("node").alias("up"))
    finding = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return differing.select(F.when(F.col("archive") != -(1 << 62), F.col("archive")).alias("archive"), F.col("node").alias("offset"), finding.alias("finding"))


def audit(spark: SparkSession, records: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate damage in a replica of archive records (archive, offset, record); see ``differences``."""
    return differences(spark, hash_tree(spark, records), hash_tree(spark, replica))
