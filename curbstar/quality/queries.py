"""Entry points that run the data quality checks against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbstar.operators.stack import union_by_name
from curbstar.quality import deliveries, profiles
from curbstar.sources.inputs import INITIAL_BATCH, Inputs
from curbstar.star.dimensions import KEY_COLUMNS, TICKET_DIMENSIONS
from curbstar.star.staging import with_event_time
from curbstar.storage.scratch import new_scratch_folder
from curbstar.storage.tables import Table


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows read, dropped and loaded per delivery, and the total fines of the loaded rows."""
    inputs = Inputs(spark, data_dir)
    return deliveries.audit_deliveries(inputs.deliveries(), inputs.fines())


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rejected rows, and list each one's time, keys and rejection reason."""
    quarantine = Table(new_scratch_folder(spark, "quarantine"), deliveries.LOAD_REJECTS)
    rejects = quarantine.replace(
        deliveries.get_rejected_rows(Inputs(spark, data_dir).deliveries())
    ).read()
    return rejects.select(
        "batch_no",
        "summons_number",
        "issue_date",
        "violation_time",
        *KEY_COLUMNS,
        "reason"
    )


def repeated_summons_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summons numbers that arrive more than once, telling harmless copies from conflicting versions."""
    return deliveries.find_duplicate_summonses(Inputs(spark, data_dir).deliveries())


def fine_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price list with the codes in use, marking each as priced, zero, unlisted or unused."""
    inputs = Inputs(spark, data_dir)
    return deliveries.check_price_coverage(inputs.deliveries(), inputs.fines())


def batch_key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that a merge would match, insert and leave untouched, per batch and dimension."""
    return deliveries.count_key_matches(Inputs(spark, data_dir).deliveries())


def batch_latest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single latest ticket in each delivery."""
    return deliveries.get_latest_tickets(Inputs(spark, data_dir).deliveries())


def late_ticket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's late-arriving tickets for months that are already loaded."""
    return deliveries.count_late_tickets(Inputs(spark, data_dir).deliveries())


def profile_ticket_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw ticket column: null count, distinct count, length range and most frequent value."""
    return profiles.profile_columns(Inputs(spark, data_dir).tickets())


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's column drift against the yearly file to detect feed changes before loading."""
    return profiles.measure_column_drift(
        Inputs(spark, data_dir).deliveries(), INITIAL_BATCH
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension members with conflicting attribute values, which deduplicating by key would hide."""
    tickets = with_event_time(Inputs(spark, data_dir).tickets())
    return union_by_name(
        profiles.count_attribute_conflicts(tickets, dimension)
        for dimension in TICKET_DIMENSIONS
    )
