"""Deal rows into shards of nearly equal size, in key order, by sampled splitters.

1. Keys are drawn with a chance that grows with their rows' sizes and number.  Their quantiles split the keys into ranges
   of similar size, and each quantile is a range of its own, so that a key of very many rows shares its range with no other.
2. Ranges of one key that turn out overfull are subdivided by a row number.
3. Running sizes within each range, added to the totals of the ranges before, give every row its exact place,
   and with it its shard and its slot there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blightwatch.plans.output import stored

# Ranges: at least this many, and more as rows grow, so that a range stays small enough for one task.
LEAST_RANGES = 64
RANGE_ROWS = 500_000
SAMPLED = 50
# A range of one key is subdivided when it holds this many times its share of rows or bytes.
OVERFULL = 1.5


def _splitters(rows: DataFrame, total: int, count: int, ranges: int) -> np.ndarray:
    """Keys that part the rows into ranges of one key, or of at most about 1 / ``ranges`` of the bytes and of the rows."""
    # every row weighs its size and the mean size, so the quantiles must be twice as many
    weight = F.col("size") + F.lit(total / count)
    step = total / (SAMPLED * ranges)
    chance = F.pmod(F.xxhash64("row", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    drawn = rows.where(chance * step < weight).select("key", F.greatest(weight, F.lit(step)).alias("weight")).toArrow().sort_by("key")
    keys, weights = drawn["key"].to_numpy(), np.cumsum(drawn["weight"].to_numpy())
    if not len(keys):
        return keys
    places = np.searchsorted(weights, weights[-1] * np.arange(1, 2 * ranges) / (2 * ranges))
    chosen = np.unique(keys[np.minimum(places, len(keys) - 1)])
    return np.union1d(chosen, chosen[chosen < np.iinfo(np.int64).max] + 1)


def shard_rows(spark: SparkSession, rows: DataFrame, shards: int = 16) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (gapless from 0 in each shard) to rows with long columns key and size (at least 1).

    Shards take the rows in key order and differ in total size by no more than about the largest row.
    Rows with equal keys stay together unless a shard ends among them; NULL keys come first.  Repeated rows each get
    a slot of their own.  Columns named shard or slot are replaced.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    key = F.coalesce(F.col("key").cast("long"), F.lit(-(1 << 63)))
    numbered = rows.select(F.struct(*kept).alias("own"), F.col("size").cast("long"), key.alias("key"), F.monotonically_increasing_id().alias("row"))
    numbered = stored(spark, numbered, "numbered")
    total, count = numbered.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(LEAST_RANGES, -(-count // RANGE_ROWS))
    splitters = _splitters(numbered, max(total, 1), max(count, 1), ranges)

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(), "right").astype(np.int32))

    ranged = numbered.withColumn("range", range_of("key"))
    loads = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), (F.min("key") == F.max("key")).alias("one_key"))
    share = F.greatest(F.col("bytes") * ranges / float(max(total, 1)), F.col("n") * ranges / float(max(count, 1)))
    parts = loads.select("range", F.when(F.col("one_key") & (share > OVERFULL), F.ceil(share)).otherwise(1).alias("parts"))
    split = ranged.join(F.broadcast(parts), "range").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")))
    split = stored(spark, split, "ranges")

    cells = split.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("range", "part")
    cells = cells.select("range", "part", (F.sum("bytes").over(before) - F.col("bytes")).alias("bytes_before"), (F.sum("n").over(before) - F.col("n")).alias("rows_before"))
    inside = Window.partitionBy("range", "part").orderBy("key", "row")
    placed = split.withColumn("up_to", F.sum("size").over(inside)).withColumn("nth", F.row_number().over(inside)).join(F.broadcast(cells), ["range", "part"])
    middle = F.col("bytes_before") + F.col("up_to") - F.col("size") / 2
    placed = placed.select("own", F.least(F.floor(middle * shards / float(max(total, 1))), F.lit(shards - 1)).cast("int").alias("shard"), (F.col("rows_before") + F.col("nth") - 1).alias("place"))
    placed = stored(spark, placed, "places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("own.*", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write sharded rows below ``path``, one folder for each shard."""
    sharded.write.mode("errorifexists").partitionBy("shard").parquet(path)
