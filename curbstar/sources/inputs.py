"""Readers for the Parquet tables in a data folder, each with an explicit schema."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from curbstar import schemas

INITIAL_BATCH = 0


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with all columns, including partition columns, in schema order."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


@dataclass(frozen=True)
class Inputs:
    """Reader for a data folder containing one Parquet file or folder per input table."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def tickets(self) -> DataFrame:
        """Read the yearly ticket file used for the initial load."""
        return read_parquet(self.spark, self.path("tickets"), schemas.TICKETS)

    def batches(self) -> DataFrame:
        """Read the incremental batches, with ``batch_no`` starting at 1."""
        return read_parquet(
            self.spark, self.path("ticket_batches"), schemas.TICKET_BATCHES
        )

    def deliveries(self) -> DataFrame:
        """Union the yearly file, as batch 0, with the incremental batches."""
        return (
            self.tickets()
            .withColumn("batch_no", lit(INITIAL_BATCH))
            .unionByName(self.batches())
        )

    def each_batch(self) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(batch_no, tickets)`` for each incremental batch, in arrival order."""
        batches = self.batches()
        for (batch_no,) in sorted(batches.select("batch_no").distinct().collect()):
            yield batch_no, batches.filter(col("batch_no") == batch_no).drop("batch_no")

    def each_delivery(self) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(batch_no, tickets)`` for the yearly file, then for each incremental batch."""
        yield INITIAL_BATCH, self.tickets()
        yield from self.each_batch()

    def fines(self) -> DataFrame:
        """Read the price list, with one amount per violation code."""
        return read_parquet(self.spark, self.path("violation_fines"), schemas.FINES)

    def payments(self) -> DataFrame:
        """Read the raw payment ledger, including duplicate entries."""
        return read_parquet(self.spark, self.path("fine_payments"), schemas.PAYMENTS)

    def ticket_lines(self) -> DataFrame:
        """Read the raw ticket CSV text, one row per line."""
        return read_parquet(self.spark, self.path("ticket_lines"), schemas.TEXT_LINES)

    def fine_files(self) -> DataFrame:
        """Read the raw price lists, one row per CSV file."""
        return read_parquet(self.spark, self.path("fine_files"), schemas.TEXT_FILES)
