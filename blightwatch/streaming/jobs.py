"""Streaming jobs: cleaned violations, per-building rollups and the live feature table.

Sources are folders of parquet files read with the feeds' declared schemas; each micro-batch
takes at most ``max_files`` new files per feed, oldest first.  Every run processes what has
arrived and stops (``availableNow``), so the jobs can be scheduled like batch jobs and resume
from their checkpoints.

- Cleaned violations append to a parquet table through the file sink, whose commit log makes
  each micro-batch visible exactly once.
- Permits after tickets append in the same way, from a join that remembers both feeds.
- Rollups keep their running aggregates in Spark's state store (checkpointed with the query)
  and emit, per micro-batch, the full current values of the buildings that changed.  Those
  rows are upserted into a stored table keyed by building: each micro-batch appends to its own
  batch folder, and a batch replayed after a failure only adds copies that readers collapse.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blightwatch.operators import cleaning, rollups
from blightwatch.sources import store
from blightwatch.sources.schemas import FEEDS


# State store providers a rollup may ask for; RocksDB keeps large state off the JVM heap.
STATE_STORES = {
    "default": None,
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
# Micro-batches between two compactions of a maintained table.
COMPACT_EVERY = 50
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_store(spark: SparkSession, name: str):
    """Start queries with the named state store, then give the caller's setting back.

    A query runs on a copy of the session taken when it starts, and its checkpoint records the
    provider, so restarts keep it.
    """
    provider = STATE_STORES[name]
    if provider is None:
        yield
        return
    previous = spark.conf.get(_PROVIDER_KEY, None)
    spark.conf.set(_PROVIDER_KEY, provider)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_PROVIDER_KEY)
        else:
            spark.conf.set(_PROVIDER_KEY, previous)


def feed_stream(spark: SparkSession, source_dir: str, feed: str, max_files: int | None = None) -> DataFrame:
    """A feed folder as a stream of rows, at most ``max_files`` new files per micro-batch (default: all)."""
    _, schema = FEEDS[feed]
    stream = spark.readStream.schema(schema)
    return (stream.option("maxFilesPerTrigger", max_files) if max_files else stream).parquet(source_dir)


def _run(query: StreamingQuery) -> None:
    """Wait until a run has processed everything that had arrived, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def clean_violations(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append cleaned violations from newly arrived files to ``table_path``; return the table."""
    cleaned = cleaning.clean_violations(feed_stream(spark, source_dir, "violations", max_files))
    query = (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table_path)
    )
    _run(query)
    return _or_empty(lambda: spark.read.parquet(table_path), cleaned)


def _maintain(
    rolled: DataFrame, table_path: str, checkpoint: str, state_store: str = "default", rows: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> None:
    """Upsert the ``rows`` of each micro-batch into the store at ``table_path``, compacted every COMPACT_EVERY batches.

    A new checkpoint numbers its batches from 0, so on a table with batches of its own the old rows would win:
    that is refused.
    """
    spark = rolled.sparkSession
    if store.matching(spark, f"{table_path}/{store.BATCH_COLUMN}=*") and not store.matching(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{table_path} was written under another checkpoint than {checkpoint}")

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(rows(batch), table_path, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            store.compact(batch.sparkSession, table_path, "building", batch_id)

    with _state_store(spark, state_store):
        query = (
            rolled.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    _run(query)


def _or_empty(read: Callable[[], DataFrame], like: DataFrame) -> DataFrame:
    """The table that ``read`` opens, or no rows of its columns if nothing has arrived yet."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return like.sparkSession.createDataFrame([], like.schema)


def current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored rows of a maintained table: per building, those of its newest batch."""
    return store.current_rows(spark, table_path, "building")


def rollup_violations(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, max_files: int | None = None, state_store: str = "default"
) -> DataFrame:
    """Keep the per-building violation rollup current as violation files arrive."""
    boxed = cleaning.violations_in_box(cleaning.clean_violations(feed_stream(spark, source_dir, "violations", max_files)))
    rolled = rollups.rollup_violations(boxed)
    _maintain(rolled, table_path, checkpoint, state_store)
    return _or_empty(lambda: current_table(spark, table_path), rolled)


def rollup_calls(
    spark: SparkSession, source_dir: str, table_path: str, checkpoint: str, max_files: int | None = None, state_store: str = "default"
) -> DataFrame:
    """Keep the per-building 311 call rollup current as call files arrive."""
    calls = cleaning.clean_calls(feed_stream(spark, source_dir, "calls", max_files))
    rolled = rollups.rollup_calls(calls)
    _maintain(rolled, table_path, checkpoint, state_store)
    return _or_empty(lambda: current_table(spark, table_path), rolled)


def building_features(
    spark: SparkSession,
    source_dirs: dict[str, str],
    table_path: str,
    checkpoint: str,
    max_files: dict[str, int] | None = None,
    state_store: str = "default",
) -> DataFrame:
    """Keep the labelled feature table current while all four feeds arrive at their own pace.

    The four streams are tagged and unioned into one stateful aggregation per building, so a
    building whose permit or violation arrives after its calls or crimes enters the table with
    everything seen so far.  Only buildings in the population (a permit or a violation) are
    written; once in, a building never leaves it, since counts only grow.
    """
    files = dict.fromkeys(FEEDS) | (max_files or {})
    streams = {feed: feed_stream(spark, source_dirs[feed], feed, files[feed]) for feed in FEEDS}
    tagged = rollups.tagged_feeds(
        cleaning.violations_in_box(cleaning.clean_violations(streams["violations"])),
        cleaning.clean_permits(streams["permits"]),
        cleaning.clean_calls(streams["calls"]),
        cleaning.clean_crimes(streams["crimes"]),
    )
    measures = rollups.building_measures(tagged)
    _maintain(measures, table_path, checkpoint, state_store, rollups.feature_rows)
    return _or_empty(lambda: current_table(spark, table_path), rollups.feature_rows(measures)).select(*rollups.FEATURE_TABLE_COLUMNS)


def permits_after_tickets(
    spark: SparkSession,
    source_dirs: dict[str, str],
    table_path: str,
    checkpoint: str,
    days: int = 365,
    max_files: dict[str, int] | None = None,
    state_store: str = "default",
) -> DataFrame:
    """Append each permit that follows a ticket at its building within ``days`` to ``table_path``; return the table.

    Both feeds arrive at their own pace and in any order.  The join keeps every ticket's and permit's key and
    time in its state, so a row finds its partners however late either comes; repeated rows are dropped
    before it.  For large state ask for the "rocksdb" store, which keeps it on disk.
    """
    files = max_files or {}
    arriving = lambda feed: feed_stream(spark, source_dirs[feed], feed, files.get(feed))
    tickets = cleaning.violations_in_box(cleaning.clean_violations(arriving("violations"), more=("TicketIssuedDT",)))
    tickets = tickets.select("TicketID", "TicketIssuedDT", *rollups.KEY).dropDuplicates(["TicketID"])
    permits = cleaning.clean_permits(arriving("permits")).select("PERMIT_NO", "PERMIT_APPLIED", "building", *rollups.KEY).dropDuplicates(["PERMIT_NO"])
    limit = F.make_dt_interval(F.lit(days))
    near = F.col("PERMIT_APPLIED").between(F.col("TicketIssuedDT"), F.col("TicketIssuedDT") + limit)
    pairs = tickets.join(permits, list(rollups.KEY)).where(near).select("TicketID", "PERMIT_NO", "building", "TicketIssuedDT", "PERMIT_APPLIED")
    with _state_store(spark, state_store):
        query = pairs.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table_path)
    _run(query)
    return _or_empty(lambda: spark.read.parquet(table_path), pairs)
