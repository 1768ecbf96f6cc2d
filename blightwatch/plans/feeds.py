"""Feed jobs: parsing, cleaning, building keys, rejects and feed reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.functions.evaluation import evaluate_once
from blightwatch.functions.grid import Grid, with_grid_cells
from blightwatch.operators import cleaning, rejects, summaries
from blightwatch.operators.latest import latest_per_key
from blightwatch.plans.output import stored
from blightwatch.session import fresh_path
from blightwatch.sources import store
from blightwatch.sources.schemas import FEEDS
from blightwatch.sources.tables import read_calls, read_crimes, read_permits, read_violations, table_path

log = logging.getLogger(__name__)

KEY_COLUMNS = cleaning.BUILDING_COLUMNS
FLOOR_GRID = Grid(rounding="floor")


def ingest_export(spark: SparkSession, rows: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write the rows read from an export as a typed table and log their number.

    The text is parsed once; the number comes from the written files' row counts.  It isn't observed while
    writing, as a session that has observed a query can no longer ship fitted logistic regressions to its tasks.
    """
    table = stored(spark, rows, name, path)
    log.info("%s: read %d rows", name, table.count())
    return table


# Cleaned feeds, lazily: downstream jobs fuse the scan, the cleaning and their own work.


def cleaned_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located violations with parsed amounts and points (lazy; nothing is written)."""
    return cleaning.clean_violations(read_violations(spark, base_dir))


def boxed_violations(spark: SparkSession, base_dir: str, grid: Grid = Grid(), more: tuple[str, ...] = ()) -> DataFrame:
    """In-box violations with their building key and, if asked, ``more`` raw columns (lazy)."""
    return cleaning.violations_in_box(cleaning.clean_violations(read_violations(spark, base_dir), more), grid)


def cleaned_permits(spark: SparkSession, base_dir: str, grid: Grid = Grid()) -> DataFrame:
    """In-box permits with their building key (lazy)."""
    return cleaning.clean_permits(read_permits(spark, base_dir), grid)


def cleaned_calls(spark: SparkSession, base_dir: str, grid: Grid = Grid()) -> DataFrame:
    """In-box 311 calls with parsed fields and building key (lazy)."""
    return cleaning.clean_calls(read_calls(spark, base_dir), grid)


def cleaned_crimes(spark: SparkSession, base_dir: str, grid: Grid = Grid()) -> DataFrame:
    """In-box crime reports with their building key (lazy)."""
    return cleaning.clean_crimes(read_crimes(spark, base_dir), grid)


def cleaned_feeds(spark: SparkSession, base_dir: str, grid: Grid = Grid()) -> dict[str, DataFrame]:
    """The four cleaned, in-box, keyed feeds by name, each with the column that dates its rows."""
    return {
        "violations": boxed_violations(spark, base_dir, grid, more=("TicketIssuedDT",)),
        "permits": cleaned_permits(spark, base_dir, grid),
        "calls": cleaned_calls(spark, base_dir, grid),
        "crimes": cleaned_crimes(spark, base_dir, grid),
    }


# Parsing jobs over every raw row.


def extract_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six money text columns of every violation as doubles."""
    raw = read_violations(spark, base_dir)
    return cleaning.parse_amounts(raw).select("TicketID", *cleaning.AMOUNT_COLUMNS)


def extract_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation and mailing points parsed from the address texts of every violation."""
    located = cleaning.parse_violation_points(read_violations(spark, base_dir))
    return located.select("TicketID", "Violation_lat", "Violation_lng", "Mailing_lat", "Mailing_lng")


def extract_site_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site points parsed from the site location text of every permit."""
    return cleaning.extract_site_points(read_permits(spark, base_dir)).select("PERMIT_NO", "site_lat", "site_lng")


def parse_call_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """311 call positions and ratings coerced to numbers; bad text becomes NULL."""
    return cleaning.parse_call_fields(read_calls(spark, base_dir)).select("ticket_id", "lat", "lng", "rating")


# Cleaning jobs; each writes its table.


def clean_violations(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Located violations with parsed amounts and points, before the box filter."""
    return stored(spark, cleaned_violations(spark, base_dir), "clean_violations", path)


def violations_in_box(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """In-box violations with their building key."""
    df = boxed_violations(spark, base_dir).select(
        "TicketID", "ViolationStreetNumber", "FineAmt", "JudgmentAmt", "Violation_lat", "Violation_lng", *KEY_COLUMNS
    )
    return stored(spark, df, "violations_in_box", path)


def clean_permits(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """In-box permits with parsed site point and building key."""
    df = cleaned_permits(spark, base_dir).select("PERMIT_NO", "site_lat", "site_lng", *KEY_COLUMNS)
    return stored(spark, df, "clean_permits", path)


def clean_calls(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """In-box 311 calls with parsed fields and building key."""
    df = cleaned_calls(spark, base_dir).select("ticket_id", "lat", "lng", "rating", *KEY_COLUMNS)
    return stored(spark, df, "clean_calls", path)


def clean_crimes(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """In-box crime reports with building key."""
    df = cleaned_crimes(spark, base_dir).select("CASEID", "CATEGORY", "LAT", "LON", *KEY_COLUMNS)
    return stored(spark, df, "clean_crimes", path)


# Grid jobs.


def grid_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both staggered grid centres of every in-box violation point."""
    parsed = cleaned_violations(spark, base_dir).select("TicketID", "Violation_lat", "Violation_lng")
    boxed = evaluate_once(parsed, "Violation_lat", "Violation_lng").filter(cleaning.in_box("Violation_lat", "Violation_lng"))
    cells = with_grid_cells(boxed, "Violation_lat", "Violation_lng")
    return cells.select("TicketID", "g0_lat", "g0_lng", "g1_lat", "g1_lng")


def assign_buildings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The building of every in-box violation (cells cut toward zero)."""
    return boxed_violations(spark, base_dir).select("TicketID", *KEY_COLUMNS)


def assign_buildings_floor(spark: SparkSession, base_dir: str) -> DataFrame:
    """The building of every in-box violation, with cells cut toward minus infinity."""
    return boxed_violations(spark, base_dir, FLOOR_GRID).select("TicketID", *KEY_COLUMNS)


# Feed reports.


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each cleaned feed; located violations are counted before and after the box."""
    clean = cleaned_violations(spark, base_dir)
    violations = clean.agg(
        F.count(F.lit(1)).alias("all"),
        F.count(F.when(cleaning.in_box("Violation_lat", "Violation_lng"), 1)).alias("boxed"),
    ).select(F.inline(F.array(
        F.struct(F.lit("violations").alias("feed"), F.col("all").alias("rows")),
        F.struct(F.lit("violations_in_box").alias("feed"), F.col("boxed").alias("rows")),
    )))
    others = summaries.row_counts(
        {
            "permits": cleaned_permits(spark, base_dir),
            "calls": cleaned_calls(spark, base_dir),
            "crimes": cleaned_crimes(spark, base_dir),
        }
    )
    return violations.unionByName(others)


def feed_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns, types and row counts of the four raw feeds, as stored."""
    raw = {feed: spark.read.parquet(table_path(base_dir, table)) for feed, (table, _) in FEEDS.items()}
    return summaries.feed_profile(raw)


def approx_buildings_per_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buildings per cleaned feed, for sizing runs.

    The sketch hashes the centre decimals, which name a building one-to-one, so no key text is
    formatted per row.  A 2% relative standard error puts the 10% sizing tolerance at five
    standard errors; tighter sketches cost several times more per row and per shuffled task.
    """
    centre = F.when(F.col("building_lat").isNotNull(), F.struct("building_lat", "building_lng"))
    centres = {feed: df.select(centre.alias("centre")) for feed, df in cleaned_feeds(spark, base_dir).items()}
    return summaries.approx_distinct_per_feed(centres, "centre", rsd=0.02)


def preview_violations(spark: SparkSession, base_dir: str, rows: int = 5) -> DataFrame:
    """A few cleaned violations, as shown after loading."""
    return cleaned_violations(spark, base_dir).select(
        "TicketID", "FineAmt", "JudgmentAmt", "Violation_lat", "Violation_lng"
    ).limit(rows)


def feed_rejects(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Raw rows the cleaning drops, with feed and reason, written as a quarantine table."""
    dropped = rejects.feed_rejects(
        read_violations(spark, base_dir), read_permits(spark, base_dir), read_calls(spark, base_dir), read_crimes(spark, base_dir)
    )
    return stored(spark, dropped, "feed_rejects", path, partition_by=("feed",)).select(*rejects.REJECT_COLUMNS)


def feed_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected rows per feed and reason."""
    return rejects.reject_counts(feed_rejects(spark, base_dir))


# Current 311 tickets.

CURRENT_TICKET_COLUMNS = (
    "ticket_id",
    "ticket_status",
    "rating",
    "ticket_created_date_time",
    "ticket_last_updated_date_time",
)


def latest_calls(calls: DataFrame) -> DataFrame:
    """One row per ticket: the version with the latest update time."""
    return latest_per_key(calls, "ticket_id", ["ticket_last_updated_date_time"], CURRENT_TICKET_COLUMNS)


def merge_calls_into(spark: SparkSession, calls: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Upsert a batch of raw call rows into the current-tickets table at ``path``."""
    store.write_batch(latest_calls(calls), path, batch_id)
    return store.current_rows(spark, path, "ticket_id", order=["ticket_last_updated_date_time"]).select(
        *CURRENT_TICKET_COLUMNS
    )


def upsert_calls_latest(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Merge the 311 ticket versions into the current-tickets table; reruns change nothing."""
    target = path or fresh_path(spark, "current_tickets")
    return merge_calls_into(spark, read_calls(spark, base_dir), target, batch_id=0)
