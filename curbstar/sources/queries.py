"""Queries that run the CSV parsers on the raw text in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from curbstar.sources import fine_csv, ticket_csv
from curbstar.sources.inputs import Inputs
from curbstar.storage.scratch import new_scratch_folder
from curbstar.storage.tables import Table


def read_ticket_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from all ticket files as typed rows, regardless of each file's header layout."""
    return ticket_csv.get_valid_records(
        ticket_csv.parse_records(Inputs(spark, data_dir).ticket_lines())
    )


def ticket_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return malformed ticket records, with their source location and rejection reason."""
    parsed = ticket_csv.parse_records(Inputs(spark, data_dir).ticket_lines())
    quarantine = Table(new_scratch_folder(spark, "quarantine"), ticket_csv.CSV_REJECTS)
    return quarantine.replace(ticket_csv.get_malformed_records(parsed)).read()


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's normalized header names and whether they match ticket columns."""
    return ticket_csv.parse_header_fields(Inputs(spark, data_dir).ticket_lines())


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to detect schema drift between deliveries."""
    return ticket_csv.infer_column_types(Inputs(spark, data_dir).ticket_lines())


def read_fine_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the codes and fine amounts from every price list."""
    return fine_csv.parse_price_lists(Inputs(spark, data_dir).fine_files())
