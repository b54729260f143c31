"""Helpers for reading corpus tables and joining per-document results back to the source rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY = ["doc_rank", "text_hash"]

_NULL_ID_RANK = 2**63 - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder``, repartitioning it if it has too few partitions to use all cores."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def document_key() -> list[Column]:
    """Return the ``DOC_KEY`` columns, which identify and order documents even when ids are null or duplicated.

    Documents are ordered by id (nulls last), then by text hash. Rows with the same id and text
    are treated as one document.
    """
    rank = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_RANK))
    return [rank.alias("doc_rank"), xxhash64("text").alias("text_hash")]


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Add ``DOC_KEY`` and pack the input columns into a ``row`` struct to avoid collisions with internal columns."""
    return docs.select(*document_key(), struct("*").alias("row"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing existing columns with the same name."""
    return unpack_row(
        df.select(struct("*").alias("row"), struct_col.alias("result")).select(
            "row", "result.*"
        )
    )


def unpack_row(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct. Other columns are appended, or replace fields with the same name."""
    row = reduce(
        lambda acc, name: acc.withField(name, col(name)),
        df.drop("row").columns,
        col("row"),
    )
    return df.select(row.alias("row")).select("row.*")


def join_by_key(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    """Apply :func:`pack_with_key` and hash join to a narrow table on ``DOC_KEY``, which avoids sorting the texts."""
    return pack_with_key(docs).join(lookup_df.hint("shuffle_hash"), DOC_KEY, how)


def anti_join_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``DOC_KEY`` is not in ``keys``, preserving the input columns."""
    return join_by_key(docs, keys.select(DOC_KEY).distinct(), "left_anti").select(
        "row.*"
    )


def held_out(n_folds: int) -> Column:
    """Return whether a document is excluded from training: its id is null or hashes to fold 0 of ``n_folds``."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))
