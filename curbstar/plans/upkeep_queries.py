"""End-to-end maintenance pipelines for a loaded star, run against a data directory.

Each function builds its own star schema in a new scratch folder and returns the stored result.
"""

import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from curbstar.functions.measures import total
from curbstar.operators.stack import union_by_name
from curbstar.plans import fact_writes, maintenance
from curbstar.plans.archiving import archive_before
from curbstar.plans.loads import BatchLoad, batch_load_id
from curbstar.plans.payment_loads import list_payments, post_payments
from curbstar.plans.publishing import publish_folders
from curbstar.plans.queries import (
    create_empty_star,
    create_loaded_star,
    create_seeded_star,
)
from curbstar.plans.withdrawal import roll_back_batch
from curbstar.reports import stored
from curbstar.reports.queries import CLOSING_DATE
from curbstar.schemas import SUMMONS, TOTAL, TIMESTAMP_NTZ
from curbstar.sources.fine_csv import get_latest_price_list
from curbstar.sources.inputs import INITIAL_BATCH, Inputs, read_parquet
from curbstar.star.dimensions import TICKET_DIMENSIONS, TIME
from curbstar.star.facts import FACTS
from curbstar.star.store import Star
from curbstar.storage.catalog import quote_identifier
from curbstar.storage.scratch import materialize, new_scratch_folder
from curbstar.storage.tables import TableSpec

FISCAL_YEAR_START = datetime.date(2023, 7, 1)

# The combined columns of the five report tables: key columns first, then measures.
_REPORT_COLUMNS = """
    violation_precinct ticket_date by_quarter by_agency by_body_type quarter depth issuing_agency issuer_command
    issuer_squad vehicle_body_type plate_id plate_type age_band
    tickets total_fines week_average fines_to_date vehicles officers peak_tickets peak_end open_bills billed balance
""".split()


def refresh_star_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all corrections and the latest prices, write the five report tables, and return their union."""
    inputs = Inputs(spark, data_dir)
    star = create_loaded_star(inputs, fact_writes.upsert_by_summons)
    maintenance.reprice(star, get_latest_price_list(inputs.fine_files()))
    names = [
        table.spec.name
        for table in stored.refresh_report_tables(star, inputs.payments(), CLOSING_DATE)
    ]
    reports = (
        spark.table(quote_identifier(star.database, name)).withColumn(
            "report", lit(name)
        )
        for name in names
    )
    return union_by_name(reports, fill_missing=True).select("report", *_REPORT_COLUMNS)


def publish_star_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star to fixed folders after each delivery, and summarize the tables read back by path."""
    inputs = Inputs(spark, data_dir)
    target = new_scratch_folder(spark, "published")
    summaries = []
    star = create_seeded_star(inputs)

    def summarize_published(spec: TableSpec) -> DataFrame:
        return _summarize_table(
            spec, read_parquet(spark, (target / spec.name).path, spec.schema)
        )

    for batch_no in _apply_batches(star, inputs):
        publish_folders(star, target)
        summary = union_by_name(
            summarize_published(table.spec) for table in star.tables
        )
        summaries.append(
            materialize(summary.select(lit(batch_no).alias("batch_no"), "*"))
        )
    return union_by_name(summaries)


def load_payment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the payment ledger to the star, retry pending payments after each delivery, and list all payments."""
    inputs = Inputs(spark, data_dir)
    star = create_seeded_star(inputs)
    for batch_no in _apply_batches(star, inputs):
        post_payments(
            star, batch_no, inputs.payments() if batch_no == INITIAL_BATCH else None
        )
    return list_payments(star)


def withdraw_batch(
    spark: SparkSession, data_dir: str, batch_no: int | None = None
) -> DataFrame:
    """Load all batches, roll one back (the first by default), and list the facts with their dimension attributes."""
    inputs = Inputs(spark, data_dir)
    star = create_loaded_star(inputs, fact_writes.append_all)
    batch_no = batch_no or inputs.batches().agg(F.min("batch_no")).first()[0]
    if batch_no is not None:
        roll_back_batch(star, inputs.deliveries(), batch_no)
    attributes = (name for dimension in TICKET_DIMENSIONS for name in dimension.columns)
    return star.ticket_facts().select(SUMMONS, "fine_amount", "event_time", *attributes)


def archive_closed_years(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = FISCAL_YEAR_START
) -> DataFrame:
    """Load all batches, move the facts before the cutoff to an archive star, and summarize both stars' tables."""
    stars = {
        "live": create_loaded_star(Inputs(spark, data_dir), fact_writes.append_all),
        "archive": create_empty_star(spark),
    }
    archive_before(stars["live"], stars["archive"], cutoff)
    return union_by_name(
        _summarize_table(table.spec, table.read()).select(
            lit(name).alias("star"), "table_name", "row_count", "total_fines"
        )
        for name, star in stars.items()
        for table in star.tables
    )


def _apply_batches(seeded_star: Star, inputs: Inputs) -> Iterator[int]:
    """Yield ``INITIAL_BATCH``, then load the batches in order, yielding each batch number after its load."""
    yield INITIAL_BATCH
    for batch_no, tickets in inputs.each_batch():
        BatchLoad(seeded_star, tickets, inputs.fines(), batch_load_id(batch_no)).run()
        yield batch_no


def _summarize_table(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return a one-row table summary: the row count, plus total fines or the time range where applicable."""
    event_time = (
        col("event_time") if spec is TIME.table else lit(None).cast(TIMESTAMP_NTZ)
    )
    return df.agg(
        lit(spec.name).alias("table_name"),
        count("*").alias("row_count"),
        (total("fine_amount") if spec is FACTS else lit(None).cast(TOTAL)).alias(
            "total_fines"
        ),
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
    )
