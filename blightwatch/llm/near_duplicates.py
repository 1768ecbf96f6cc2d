"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact verification.

1. Each text becomes a set of word shingles and a MinHash signature.  Texts with equal sets
   form one class, which stands for all its copies from here on.
2. Signatures are cut into bands.  Classes that agree in a whole band share a bucket.
3. In each bucket one class, the hub, is compared with the others, so a bucket of n classes gives
   n - 1 candidates, not n * n.
4. A candidate's signatures are compared batch by batch.  It is dropped once the posterior
   probability that the similarity reaches the threshold falls below the chosen miss probability.
5. The rest are verified on the full shingle sets of the whole texts.
6. Buckets whose classes are now all connected are finished.  In the others, the classes outside
   the largest component may still have links.  Similar sets share one of their rarest shingles, so
   only classes that do are compared; where very many share one, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.llm.words import hash_words, mix, runs, shingle_set
from blightwatch.plans.components import connected_components
from blightwatch.plans.output import stored

# 40 bands of 6 rows miss a pair of similarity 0.8 about five times in a million.
BANDS, ROWS = 40, 6
HASHES = BANDS * ROWS
BATCH = 40
MISS = 1e-6
# Texts on each side of a block in which texts are compared that no hub has linked.  Fewer that share a rare shingle are compared pair by pair.
BLOCK = 500
# Shingles are ordered by how common they are; their counts are kept in this many slots, whatever the input.
SLOTS = 1 << 18


class Rule(NamedTuple):
    """What links two texts: shingles of ``width`` words, ``percent`` of them shared; and the chance to miss a link."""

    percent: int
    width: int
    miss: float


_RANDOM = np.random.default_rng(1)
_FACTORS = (_RANDOM.integers(0, 1 << 31, (HASHES, 1)) * 2 + 1).astype(np.uint32)
_SHIFTS = _RANDOM.integers(0, 1 << 32, (HASHES, 1)).astype(np.uint32)
_SKETCH = "doc_id long, text_hash long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def _signature(shingles: np.ndarray) -> np.ndarray:
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(x), 8192):
        np.minimum(least, (x[at : at + 8192] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def _set_key(shingles: np.ndarray) -> tuple[int, int]:
    """Two order-free sums that identify a set of shingles."""
    return int(shingles.sum().view(np.int64)), int(mix(shingles + np.uint64(77)).sum().view(np.int64))


def _sketch(rule: Rule):
    band_seeds = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    steps = np.array([[pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(ROWS)]], np.uint64)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in runs(batch.column("text")):
                words = hash_words(data, bounds)
                sizes, keys, bands, signatures = [], [], [], []
                for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                    shingles = shingle_set(words.hashes[start:end], rule.width)
                    sizes.append(len(shingles))
                    keys.append(_set_key(shingles))
                    if len(shingles):
                        least = _signature(shingles)
                        bands.append(mix((least.reshape(BANDS, ROWS) * steps).sum(axis=1, dtype=np.uint64) + band_seeds).view(np.int64))
                        # the lowest byte: the highest is 0 in nearly every minimum of a longer text
                        signatures.append((least & np.uint32(0xFF)).astype(np.uint8).tobytes())
                    else:
                        bands.append([])
                        signatures.append(b"")
                own = [batch.column(c).slice(row, len(sizes)) for c in ("doc_id", "text_hash")]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(sizes, pa.int64()), pa.array([a for a, _ in keys], pa.int64()), pa.array([b for _, b in keys], pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                    ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands", "signature"],
                )

    return task


@lru_cache(maxsize=8)
def fewest_matches(threshold: float, miss: float) -> np.ndarray:
    """For n = BATCH, 2 * BATCH, ... compared hashes, the fewest matches that keep a pair.

    With a uniform prior, the posterior probability of a similarity of at least t after m matches in
    n is P(at most m successes in n + 1 trials of probability t).
    """
    t = threshold + (1 - threshold) / 256  # one byte of each hash is kept, and unequal hashes agree in it by chance
    fewest = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        fewest.append(m)
    return np.array(fewest)


def _likely(a: np.ndarray, b: np.ndarray, fewest: np.ndarray) -> np.ndarray:
    """The rows whose signatures still match well enough after every batch of hashes."""
    left = np.arange(len(a))
    matches = np.zeros(len(a), int)
    for k, least in enumerate(fewest):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches[left] += (a[left, part] == b[left, part]).sum(axis=1)
        left = left[matches[left] >= least]
    return left


def _prune(rule: Rule):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in ("signature_a", "signature_b"))
            yield batch.select(["a", "b"]).take(pa.array(_likely(a, b, fewest_matches(rule.percent / 100, rule.miss))))

    return task


def _verify(rule: Rule):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict = {}
            linked = []
            sides = []
            for side in "ab":
                sets = []
                ids = batch.column(side).to_pylist()
                for row, data, bounds in runs(batch.column(f"text_{side}")):
                    words = hash_words(data, bounds)
                    for k, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                        if ids[row + k] not in known:
                            known[ids[row + k]] = shingle_set(words.hashes[start:end], rule.width)
                        sets.append(known[ids[row + k]])
                sides.append(sets)
            for a, b in zip(*sides, strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True)) if len(a) and len(b) else 0
                linked.append(both > 0 and 100 * both >= rule.percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return task


def _links(texts: DataFrame, classes: DataFrame, pairs: DataFrame, rule: Rule) -> DataFrame:
    """The candidate pairs (a, b) whose shingle sets are similar enough."""
    side = lambda c: classes.select(F.col("class_id").alias(c), F.col("signature").alias(f"signature_{c}"))
    signed = pairs.join(side("a"), "a").join(side("b"), "b")
    likely = signed.select("a", "b", "signature_a", "signature_b").mapInArrow(_prune(rule), "a long, b long")
    likely = stored(texts.sparkSession, likely, "likely-pairs")
    text = lambda c: texts.select(F.col("class_id").alias(c), F.col("text").alias(f"text_{c}"))
    full = likely.join(text("a"), "a").join(text("b"), "b")
    return full.mapInArrow(_verify(rule), "a long, b long").distinct()


def _compare_block(rule: Rule):
    def task(rows: pa.Table) -> pa.Table:
        """Links of the block's outside texts with its other texts, by a count of shared shingles for all at once."""
        rows = rows.combine_chunks()
        ids = np.array(rows["class_id"])
        sets = []
        for _, data, bounds in runs(rows["text"]):
            words = hash_words(data, bounds)
            sets += [shingle_set(words.hashes[start:end], rule.width) for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        outside = np.array(rows["outside"])
        others = np.flatnonzero(~outside)
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        sizes = np.array([len(s) for s in sets])
        if not len(others):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        values = np.concatenate([sets[k] for k in others])
        order = np.argsort(values)
        values, owners = values[order], np.repeat(np.arange(len(others)), sizes[others])[order]
        a, b = [], []
        for k in np.flatnonzero(outside):
            likely = _likely(np.broadcast_to(signatures[k], (len(others), HASHES)), signatures[others], fewest_matches(rule.percent / 100, rule.miss))
            if not len(likely):
                continue
            first, last = np.searchsorted(values, sets[k]), np.searchsorted(values, sets[k], "right")
            many = last - first
            at = np.repeat(first - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
            both = np.bincount(owners[at], minlength=len(others))[likely]
            linked = likely[100 * both >= rule.percent * (sizes[k] + sizes[others[likely]] - both)]
            b += ids[others[linked]].tolist()
            a += [int(ids[k])] * len(linked)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return task


def _text_sets(batch: pa.RecordBatch, rule: Rule) -> Iterator[tuple[int, np.ndarray]]:
    """The row and shingle set of each text of a batch."""
    for row, data, bounds in runs(batch.column("text")):
        words = hash_words(data, bounds)
        for k, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            yield row + k, shingle_set(words.hashes[start:end], rule.width)


def _count_shingles(rule: Rule):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, shingles in _text_sets(batch, rule):
                np.add.at(total, shingles % np.uint64(SLOTS), 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["slot", "n"])

    return task


def _rarest(rule: Rule, counts: np.ndarray):
    """Each text's rarest shingles, so many that similar sets have one in common: class_id, outside, shingle."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [np.zeros(0, int)], [np.zeros(0, np.uint64)]
            for row, shingles in _text_sets(batch, rule):
                shared = -(-rule.percent * len(shingles) // 100)
                order = np.lexsort((shingles, counts[shingles % np.uint64(SLOTS)]))
                found.append(shingles[order[: len(shingles) - shared + 1]])
                rows.append(np.full(len(found[-1]), row))
            own = batch.select(["class_id", "outside"]).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(np.concatenate(found).view(np.int64))], ["class_id", "outside", "shingle"])

    return task


def _rest_links(buckets: DataFrame, components: DataFrame, texts: DataFrame, classes: DataFrame, rule: Rule) -> DataFrame:
    """Links that the hubs missed, among classes that share a bucket but no component yet.

    An open bucket is put to its largest component, the core.  Classes outside a core are compared with
    those that share one of their rarest shingles.  Where more than BLOCK classes share one, they are compared
    with all such classes of the core's open buckets, in blocks of at most about BLOCK by BLOCK texts, so
    neither side of a large group has to fit in one task, and no pair becomes a row unless it is a link.
    """
    spark = texts.sparkSession
    labelled = buckets.join(components, buckets.class_id == components.node, "left").select("bucket", "class_id", F.coalesce("component", "class_id").alias("component"))
    labelled = stored(spark, labelled, "labelled")
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    cores = sizes.groupBy("bucket").agg(F.max(F.struct("n", -F.col("component"))).alias("core"), F.count("*").alias("parts"), F.sum("n").alias("n"))
    cores = cores.where("parts > 1 AND n > 2").select("bucket", (-F.col("core.col2")).alias("core"))
    near = labelled.join(cores, "bucket").select("core", "class_id", (F.col("component") != F.col("core")).alias("outside")).distinct()
    near = stored(spark, near, "neighbours")

    left = near.groupBy("class_id").agg(F.max("outside").alias("outside"))
    left = stored(spark, texts.join(left, "class_id").select("class_id", "outside", "text"), "open-texts")
    table = left.mapInArrow(_count_shingles(rule), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(SLOTS, np.int64)
    common[table["slot"]] = table["n"]
    rare = stored(spark, left.mapInArrow(_rarest(rule, common), "class_id long, outside boolean, shingle long"), "rare-shingles")
    groups = rare.groupBy("shingle").agg(F.count("*").alias("n"), F.max("outside").alias("open")).where("n > 1 AND open")
    few = rare.join(groups.where(F.col("n") <= BLOCK), "shingle")
    asking, asked = few.where("outside").select("shingle", F.col("class_id").alias("x")), few.select("shingle", F.col("class_id").alias("y"))
    pairs = asking.join(asked, "shingle").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    near = near.join(rare.join(groups.where(F.col("n") > BLOCK), "shingle").select("class_id").distinct(), "class_id")

    counts = near.groupBy("core").agg(F.ceil(F.sum(F.col("outside").cast("int")) / BLOCK).alias("rows"), F.ceil(F.count("*") / BLOCK).alias("columns"))
    full = near.join(counts, "core").join(classes.select("class_id", "signature"), "class_id").join(texts, "class_id")
    own = lambda n: F.pmod(F.xxhash64("class_id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    common = ["core", "class_id", "signature", "text"]
    asking = full.where("outside").select(*common, F.lit(True).alias("outside"), own(F.col("rows")).alias("row"), every("columns").alias("column"))
    asked = full.select(*common, F.lit(False).alias("outside"), own(F.col("columns")).alias("column"), every("rows").alias("row"))
    found = asking.unionByName(asked).groupBy("core", "row", "column").applyInArrow(_compare_block(rule), "a long, b long")
    return found.where("a <> b").union(_links(texts, classes, pairs, rule)).distinct()


def near_duplicate_components(spark: SparkSession, docs: DataFrame, percent: int = 80, width: int = 5, miss: float = MISS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, text_hash (xxhash64 of the text).

    Two documents are linked if 100 * shared >= ``percent`` * united distinct shingles of ``width`` words.
    ``component_id`` is the smallest doc_id that links reach; ``kept`` marks the document that has it, and of
    different linked texts with that id only the one of the smallest text_hash.
    Texts are lower-cased (A-Z) and split at white space; a text of fewer words is one
    shingle.  A text that is NULL or has no words is linked with nothing.  A row without doc_id is kept, takes no part, and
    has a NULL component.  Rows that repeat an id each follow their own text.  Other columns are ignored.
    """
    rule = Rule(percent, width, miss)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))
    sketches = stored(spark, docs.mapInArrow(_sketch(rule), _SKETCH), "sketches")
    shared = [F.first(c).alias(c) for c in ("bands", "signature")]
    able = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    # a class has a key of its own: different texts may share an id
    key = F.shiftrightunsigned(F.xxhash64("set_a", "set_b"), 1).alias("class_id")
    classes = able.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "text_hash")).alias("head"), *shared)
    classes = stored(spark, classes.select("*", key), "classes")

    banded = classes.select("class_id", F.explode("bands").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = stored(spark, banded.join(crowded, "bucket"), "buckets")

    wanted = buckets.select("class_id").distinct().join(classes, "class_id").select("class_id", "head.doc_id", "head.text_hash")
    texts = stored(spark, docs.join(wanted, ["doc_id", "text_hash"]).select("class_id", "text").distinct(), "candidate-texts")

    hubs = buckets.groupBy("bucket").agg(F.min("class_id").alias("a"))
    pairs = buckets.join(hubs, "bucket").where("a <> class_id").select("a", F.col("class_id").alias("b")).distinct()
    hub_links = stored(spark, _links(texts, classes, pairs, rule), "hub-links")
    components = connected_components(spark, hub_links)
    rest = stored(spark, _rest_links(buckets, components, texts, classes, rule), "rest-links")
    # the late links only have to join whole components
    component_of = lambda c: components.select(F.col("node").alias(c), F.col("component").alias(f"component_{c}"))
    between = rest.join(component_of("a"), "a", "left").join(component_of("b"), "b", "left")
    merged = connected_components(spark, between.select(F.coalesce("component_a", "a").alias("a"), F.coalesce("component_b", "b").alias("b")))

    named = classes.join(components, classes.class_id == components.node, "left").select("set_a", "set_b", "head", F.coalesce("component", "class_id").alias("part"))
    named = named.join(merged, named.part == merged.node, "left").select("set_a", "set_b", "head", F.coalesce("component", "part").alias("part"))
    named = stored(spark, named, "named")
    firsts = named.groupBy("part").agg(F.min("head").alias("first"), F.count("*").alias("n")).where("n > 1").select("part", "first")
    named = named.join(firsts, "part", "left").select("set_a", "set_b", F.coalesce("first", "head").alias("first"))
    rows = sketches.select("doc_id", "text_hash", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left")
    linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.when(linkable, F.col("first.doc_id")).otherwise(F.col("doc_id"))
    kept = F.when(linkable, F.struct("doc_id", "text_hash") == F.col("first")).otherwise(True)
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"), "text_hash")
