"""Readers for raw text, stored as plain files or archived in a Parquet table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, monotonically_increasing_id

from curbstar import schemas
from curbstar.operators.joins import lookup_join
from curbstar.sources.inputs import read_parquet
from curbstar.storage.locations import Location
from curbstar.storage.scratch import materialize


def is_archive(path: str) -> bool:
    """Return whether the path points to a Parquet archive rather than plain text files."""
    return path.rstrip("/").endswith(".parquet")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, folder or glob, each with its file name and input ``split`` offset.

    Lines end in LF, CRLF or CR, and ``line_id`` increments within a split. Split boundaries depend on
    the available executors, so the IDs are stable only after the rows are materialized.
    """
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first ``line`` of each file."""
    return (
        lines.filter("split = 0")
        .groupBy("file_name")
        .agg(min_by("line", "line_id").alias("line"))
    )


def with_line_numbers(
    subset: DataFrame, all_lines: DataFrame, scratch: Location | None = None
) -> DataFrame:
    """Add ``line_no`` to a subset of the materialized scan ``all_lines``, using cumulative line counts by split."""
    splits = all_lines.groupBy("file_name", "split").agg(
        count("*").alias("size"), F.max("line_id").alias("last")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = splits.select(
        "file_name", "split", (last_line_no - col("last")).alias("shift")
    )
    with_offsets = lookup_join(
        subset, materialize(offsets, scratch), ["file_name", "split"]
    )
    return with_offsets.withColumn("line_no", col("line_id") + col("shift")).drop(
        "split", "shift"
    )


def read_lines(
    spark: SparkSession, path: str, scratch: Location | None = None
) -> DataFrame:
    """Read text files or a Parquet archive as one row per line, with file name and line number."""
    if is_archive(path):
        return read_parquet(spark, path, schemas.TEXT_LINES)
    lines = materialize(scan_lines(spark, path), scratch)
    return with_line_numbers(lines, lines, scratch).select(*schemas.TEXT_LINES.names)


def read_small_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file's full content into one row. A path ending in ``.parquet`` is read as a table of such rows."""
    if is_archive(path):
        return read_parquet(spark, path, schemas.TEXT_FILES)
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("content")
    )
