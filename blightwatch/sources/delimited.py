"""Read city exports kept as headed delimited text (CSV or TSV) with quoted multi-line fields.

The exports quote string fields, double inner quotes and keep line breaks inside fields, so the
reader runs in multi-line mode with ``"`` as both quote and escape character.  A multi-line file
cannot be split between tasks, so a large export should arrive as many files; each file is then
read by its own task.  Pass ``multi_line=False`` for exports without embedded line breaks, which
lets Spark split single large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blightwatch.sources import schemas

# Text form of timestamps in the exports: ISO-8601 with fraction and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Read headed delimited text with a declared schema: no inference pass, no row lost.

    Text is kept exactly (no trimming, line breaks and quotes intact); an empty unquoted field
    is NULL.  Rows that do not fit the schema fail the read rather than vanish silently.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_violations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The violations export (comma-separated)."""
    return read_delimited(spark, path, schemas.VIOLATIONS, sep=",")


def read_permits_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The demolition permits export (tab-separated)."""
    return read_delimited(spark, path, schemas.PERMITS, sep="\t")


def read_calls_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 311 calls export (comma-separated)."""
    return read_delimited(spark, path, schemas.CALLS, sep=",")


def read_crimes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The crime export (comma-separated)."""
    return read_delimited(spark, path, schemas.CRIMES, sep=",")
