"""End-to-end load pipelines that run against a data directory.

Each function builds its own star schema in a new scratch folder and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from curbstar.functions.measures import total
from curbstar.operators.stack import union_by_name
from curbstar.plans import fact_writes, maintenance
from curbstar.plans.file_loads import load_incremental, load_initial
from curbstar.plans.loads import BatchLoad, batch_load_id, build_star
from curbstar.schemas import INT
from curbstar.sources.deliveries import CsvDelivery, ParquetDelivery
from curbstar.sources.fine_csv import get_latest_price_list
from curbstar.sources.inputs import Inputs
from curbstar.star.facts import FACTS
from curbstar.star.staging import filter_loadable
from curbstar.star.store import Star
from curbstar.star.views import create_flat_view
from curbstar.storage.catalog import quote_identifier
from curbstar.storage.scratch import new_scratch_folder
from curbstar.storage.tables import Table


def create_empty_star(spark: SparkSession) -> Star:
    """Create an empty star in a new scratch folder, using the folder name as the database name."""
    folder = new_scratch_folder(spark, "star")
    return Star(spark, folder.path, database=folder.name)


def create_seeded_star(inputs: Inputs) -> Star:
    """Create a star and load the yearly tickets into it."""
    star = create_empty_star(inputs.spark)
    load_initial(star, _yearly_delivery(inputs))
    return star


def _yearly_delivery(inputs: Inputs) -> ParquetDelivery:
    return ParquetDelivery(inputs.path("tickets"), inputs.path("violation_fines"))


def _csv_delivery(inputs: Inputs) -> CsvDelivery:
    return CsvDelivery(inputs.path("ticket_lines"), inputs.path("fine_files"))


def _batch_loads(
    star: Star, inputs: Inputs, policy: fact_writes.FactPolicy = fact_writes.append_all
) -> list[BatchLoad]:
    fines = inputs.fines()
    return [
        BatchLoad(star, tickets, fines, batch_load_id(batch_no), policy)
        for batch_no, tickets in inputs.each_batch()
    ]


def create_loaded_star(inputs: Inputs, policy: fact_writes.FactPolicy) -> Star:
    """Create a star and load the yearly tickets and all batches into it."""
    star = create_seeded_star(inputs)
    for load in _batch_loads(star, inputs, policy):
        load.run()
    return star


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star from the yearly tickets, and list its facts."""
    return create_seeded_star(Inputs(spark, data_dir)).fact_listing()


def fact_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after the initial load: surrogate keys, fine, location and details."""
    return create_seeded_star(Inputs(spark, data_dir)).facts.read()


def star_flat_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized view over the five tables: each fact with all its dimension attributes."""
    return spark.table(create_flat_view(create_seeded_star(Inputs(spark, data_dir))))


def initial_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star from raw ticket CSV and the latest price list, and list its facts."""
    star = create_empty_star(spark)
    load_initial(star, _csv_delivery(Inputs(spark, data_dir)))
    return star.fact_listing()


def initial_load_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star from the batches, overwrite it with the yearly tickets, and count rows per table and partition."""
    inputs = Inputs(spark, data_dir)
    star = create_empty_star(spark)
    build_star(star, inputs.batches().drop("batch_no"), inputs.fines())
    load_initial(star, _yearly_delivery(inputs))

    def count_rows(table: Table) -> DataFrame:
        partition_cols = [
            (
                col(name) if name in table.spec.partition_by else lit(None).cast(INT)
            ).alias(name)
            for name in FACTS.partition_by
        ]
        df = spark.table(quote_identifier(star.database, table.spec.name))
        grouped = df.groupBy(lit(table.spec.name).alias("table_name"), *partition_cols)
        return grouped.agg(count("*").alias("row_count"))

    return union_by_name(map(count_rows, star.tables))


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each batch to the seeded star, appending all its facts, and list the facts."""
    return create_loaded_star(
        Inputs(spark, data_dir), fact_writes.append_all
    ).fact_listing()


def incremental_load_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each batch, appending only facts with new summons numbers, and list the facts."""
    return create_loaded_star(
        Inputs(spark, data_dir), fact_writes.append_new
    ).fact_listing()


def upsert_fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch so that a summons keeps only the facts from its latest delivery, and list the facts."""
    return create_loaded_star(
        Inputs(spark, data_dir), fact_writes.upsert_by_summons
    ).fact_listing()


def incremental_load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the raw CSV files to the seeded star as one batch at the latest prices, and list the facts."""
    inputs = Inputs(spark, data_dir)
    star = create_seeded_star(inputs)
    load_incremental(star, _csv_delivery(inputs), "csv-batch")
    return star.fact_listing()


def incremental_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery. The resulting facts must match those of an uninterrupted run.

    The first batch is interrupted after its dimension merge and the last one after its fact write. Each is
    then rerun in full through a separate ``Star`` instance, which sees only the persisted state.
    """
    inputs = Inputs(spark, data_dir)
    star = create_seeded_star(inputs)
    reopened_star = Star(spark, star.location.path, star.database)
    first_attempts = _batch_loads(star, inputs)
    for attempt, retry in zip(
        first_attempts, _batch_loads(reopened_star, inputs), strict=True
    ):
        if attempt is first_attempts[0]:
            attempt.merge_dimensions()
        if attempt is first_attempts[-1]:
            attempt.merge_dimensions()
            attempt.write_facts()
        retry.run()
    return reopened_star.fact_listing()


def overwrite_fact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the month partitions for which the combined batches have facts, and return totals for all months."""
    inputs = Inputs(spark, data_dir)
    star = create_seeded_star(inputs)
    delivery = inputs.batches().drop("batch_no")
    BatchLoad(
        star, delivery, inputs.fines(), "restatement", fact_writes.replace_months
    ).run()

    partition_cols = list(FACTS.partition_by)
    replaced_months = (
        filter_loadable(delivery)
        .select(*partition_cols, lit(True).alias("replaced"))
        .distinct()
    )
    facts_by_month = star.facts.read().groupBy(*partition_cols)
    totals = facts_by_month.agg(
        count("*").alias("fact_rows"),
        count_distinct("summons_number").alias("summons_count"),
        total("fine_amount").alias("total_fines"),
    )
    return replaced_months.join(totals, partition_cols, "right").fillna(
        {"replaced": False}
    )


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files that the batches leave in the fact table, and report the result per month."""
    return maintenance.compact(
        create_loaded_star(Inputs(spark, data_dir), fact_writes.append_all),
        maintenance.MAX_FILES,
    )


def reprice_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the seeded star's fines from the latest price list, and report the effect on each month."""
    inputs = Inputs(spark, data_dir)
    return maintenance.reprice(
        create_seeded_star(inputs), get_latest_price_list(inputs.fine_files())
    )
