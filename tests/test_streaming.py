"""Streaming jobs end with the batch results, across stops, restarts and late rows."""

import pytest
from pyspark.sql import functions as F

from blightwatch.operators import cleaning, rollups
from blightwatch.plans import buildings
from blightwatch.session import fresh_path
from blightwatch.sources import store
from blightwatch.sources.tables import read_feed
from blightwatch.streaming import jobs


def _arrive(spark, base, feed, folder, parts, which):
    """Append the ``which`` parts of the feed, cut by arrival order, to ``folder``."""
    raw = read_feed(spark, base, feed).withColumn("_row", F.col("_metadata.row_index"))
    for i in which:
        part = raw.filter(F.col("_row") % parts == i).drop("_row")
        part.coalesce(1).write.mode("append").parquet(folder)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_violations_resumes_without_loss_or_repeats(spark, odd):
    src, table, ckpt = (fresh_path(spark, n) for n in ("src", "table", "ckpt"))
    _arrive(spark, odd, "violations", src, 4, [0, 1])
    jobs.clean_violations(spark, src, table, ckpt)
    jobs.clean_violations(spark, src, table, ckpt)  # a rerun with nothing new adds nothing
    _arrive(spark, odd, "violations", src, 4, [2, 3])
    streamed = jobs.clean_violations(spark, src, table, ckpt, max_files=1)
    assert _same(streamed, cleaning.clean_violations(read_feed(spark, odd, "violations")))


def test_rollups_resume_and_match_batch(spark, odd):
    src, table, ckpt = (fresh_path(spark, n) for n in ("calls", "table", "ckpt"))
    _arrive(spark, odd, "calls", src, 3, [2])  # the newest rows arrive first: late rows follow
    jobs.rollup_calls(spark, src, table, ckpt)
    _arrive(spark, odd, "calls", src, 3, [0, 1])
    streamed = jobs.rollup_calls(spark, src, table, ckpt)
    assert _same(streamed, buildings.rollup_calls(spark, odd))


def test_feature_table_stream_matches_batch(spark, odd):
    folders = {feed: fresh_path(spark, feed) for feed in ("violations", "permits", "calls", "crimes")}
    table, ckpt = fresh_path(spark, "features"), fresh_path(spark, "ckpt")
    # calls and crimes arrive in full before any permit or violation
    for feed in ("calls", "crimes"):
        _arrive(spark, odd, feed, folders[feed], 2, [0, 1])
    for feed in ("violations", "permits"):
        _arrive(spark, odd, feed, folders[feed], 2, [1])
    jobs.building_features(spark, folders, table, ckpt, {"calls": 2})
    for feed in ("violations", "permits"):
        _arrive(spark, odd, feed, folders[feed], 2, [0])
    streamed = jobs.building_features(spark, folders, table, ckpt)
    assert _same(streamed, buildings.feature_table(spark, odd).select(*rollups.FEATURE_TABLE_COLUMNS))


def test_rollup_on_rocksdb_state_matches_batch_and_leaves_session_setting(spark, odd):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    src, table, ckpt = (fresh_path(spark, n) for n in ("calls", "table", "ckpt"))
    _arrive(spark, odd, "calls", src, 2, [0])
    jobs.rollup_calls(spark, src, table, ckpt, state_store="rocksdb")
    _arrive(spark, odd, "calls", src, 2, [1])
    streamed = jobs.rollup_calls(spark, src, table, ckpt, state_store="rocksdb")
    assert _same(streamed, buildings.rollup_calls(spark, odd))
    assert spark.conf.get(key, None) == before


def test_maintained_tables_are_compacted_and_keep_to_their_checkpoint(spark, odd, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    src, table, ckpt = (fresh_path(spark, n) for n in ("calls", "table", "ckpt"))
    _arrive(spark, odd, "calls", src, 5, range(5))
    streamed = jobs.rollup_calls(spark, src, table, ckpt, max_files=1)
    assert _same(streamed, buildings.rollup_calls(spark, odd))
    through, base = store.newest_base(spark, table)
    assert through >= 3
    read = {f.split("/table-")[1].split("/")[1] for f in store.read_batches(spark, table).select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert "_bases" in read and all(int(r.split("=")[1]) > through for r in read - {"_bases"})
    with pytest.raises(ValueError, match="older than"):
        store.write_batch(streamed, table, 0)
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.rollup_calls(spark, src, table, fresh_path(spark, "ckpt"))
