"""Staging and per-dimension queries over a data directory.

Functions that persist a dimension write it to a new scratch folder and return the rows read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from curbstar.operators.numbering import add_row_number
from curbstar.operators.stack import union_by_name
from curbstar.plans import dimension_loads
from curbstar.session import run_concurrently
from curbstar.sources.inputs import INITIAL_BATCH, Inputs
from curbstar.star.dimensions import (
    DIMENSIONS,
    ISSUER,
    TIME,
    VEHICLE,
    VIOLATION,
    Dimension,
)
from curbstar.star.facts import (
    SURROGATE_KEYS,
    Members,
    resolve_late_members,
    with_unknown_members,
)
from curbstar.star.staging import stage, with_event_time
from curbstar.storage.scratch import materialize, new_scratch_folder
from curbstar.storage.tables import Table


def _seed_dimension(inputs: Inputs, dimension: Dimension) -> Table:
    table = Table(new_scratch_folder(inputs.spark, "dimension"), dimension.table)
    dimension_loads.write_dimension_draft(
        table, dimension, with_event_time(inputs.tickets())
    ).publish()
    return table


def _merge_all_batches(inputs: Inputs, dimension: Dimension) -> DataFrame:
    """Merge all batches and return the dimension with each member's first batch and initial-load surrogate key."""
    table = _seed_dimension(inputs, dimension)
    surrogate_key = col(dimension.surrogate_key)
    natural_key = struct(*dimension.natural_key)
    initial_keys_df = table.read().select(
        natural_key.alias("member"), surrogate_key.alias("initial_sk")
    )
    first_batch = when(isnotnull("initial_sk"), INITIAL_BATCH)
    for batch_no, tickets in inputs.each_batch():
        added_keys = dimension_loads.merge_dimension(
            table, dimension, with_event_time(tickets)
        )
        first_batch = first_batch.when(surrogate_key < added_keys.stop, batch_no)
    joined_df = table.read().join(initial_keys_df, natural_key == col("member"), "left")
    return joined_df.select(
        *table.spec.schema.names, first_batch.alias("first_batch"), "initial_sk"
    )


def _snapshots(inputs: Inputs, dimension: Dimension) -> DataFrame:
    """Return the dimension's state after each batch, treating every delivery as a full snapshot."""
    table = Table(
        new_scratch_folder(inputs.spark, "snapshots"),
        dimension_loads.snapshot_spec(dimension),
    )
    snapshots = []
    for batch_no, tickets in inputs.each_delivery():
        snapshot_df = dimension_loads.snapshot_dimension(
            table, dimension, with_event_time(tickets)
        ).read()
        snapshots.append(snapshot_df.select(lit(batch_no).alias("batch_no"), "*"))
    return union_by_name(snapshots).filter(col("batch_no") != INITIAL_BATCH)


def _select_resolution_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "batch_no",
        "summons_number",
        "event_time",
        *SURROGATE_KEYS,
        "unresolved",
        "fine_amount"
    )


def stage_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the yearly tickets: add the event time and fine, and drop duplicates and rows without an event time."""
    inputs = Inputs(spark, data_dir)
    return stage(inputs.tickets(), inputs.fines())


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per plate and plate type, with the attributes from its latest ticket."""
    return _seed_dimension(Inputs(spark, data_dir), VEHICLE).read()


def dim_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per violation code and precinct, with its shortest description."""
    return _seed_dimension(Inputs(spark, data_dir), VIOLATION).read()


def dim_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per officer code and precinct, with the unit from the officer's latest ticket."""
    return _seed_dimension(Inputs(spark, data_dir), ISSUER).read()


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per minute that has a ticket, with its calendar attributes."""
    return _seed_dimension(Inputs(spark, data_dir), TIME).read()


def merge_dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches into the vehicle dimension and return the result."""
    return _merge_all_batches(Inputs(spark, data_dir), VEHICLE)


def merge_dim_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch's shortest descriptions into the violation dimension and return the result."""
    return _merge_all_batches(Inputs(spark, data_dir), VIOLATION)


def merge_dim_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issuer dimension after upserting all batches. Command and squad are updated; agency is preserved."""
    return _merge_all_batches(Inputs(spark, data_dir), ISSUER)


def append_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each batch's new minutes to the time dimension and return the result."""
    return _merge_all_batches(Inputs(spark, data_dir), TIME)


def replace_dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle dimension after each batch, treating every delivery as a full snapshot."""
    return _snapshots(Inputs(spark, data_dir), VEHICLE)


def replace_dim_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation dimension after each batch, treating every delivery as a full snapshot."""
    return _snapshots(Inputs(spark, data_dir), VIOLATION)


def replace_dim_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issuer dimension after each full snapshot. Officers in the previous snapshot keep their agency."""
    return _snapshots(Inputs(spark, data_dir), ISSUER)


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each vehicle, with the batches that opened and closed each version."""
    table = Table(
        new_scratch_folder(spark, "history"), dimension_loads.history_spec(VEHICLE)
    )
    for batch_no, tickets in Inputs(spark, data_dir).each_delivery():
        dimension_loads.update_history(
            table, VEHICLE, with_event_time(tickets), batch_no
        )
    return table.read().drop("closed")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive vehicle surrogate keys, ordered by first batch, plate and plate type."""
    deliveries_df = with_event_time(Inputs(spark, data_dir).deliveries())
    vehicles_df = deliveries_df.groupBy(*VEHICLE.natural_key).agg(
        F.min("batch_no").alias("first_batch")
    )
    numbered_df = add_row_number(
        vehicles_df, ["first_batch", *VEHICLE.natural_key], VEHICLE.surrogate_key
    )
    return numbered_df.select(
        VEHICLE.surrogate_key, *VEHICLE.natural_key, "first_batch"
    )


def fact_with_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all staged batch tickets against the yearly dimensions, using key -1 for missing members."""
    inputs = Inputs(spark, data_dir)
    members = run_concurrently(
        spark, lambda dimension: _seed_dimension(inputs, dimension).read(), DIMENSIONS
    )
    return _select_resolution_columns(
        with_unknown_members(inputs.batches(), inputs.fines(), members)
    )


def repair_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the batch tickets, merge their late-arriving dimension members, then backfill the surrogate keys.

    Afterwards, only natural keys that contain a null still map to the unknown member.
    """
    inputs = Inputs(spark, data_dir)
    tables = run_concurrently(
        spark, lambda dimension: _seed_dimension(inputs, dimension), DIMENSIONS
    )

    def read_members() -> Members:
        return {dimension: table.read() for dimension, table in tables.items()}

    def merge_late_members(dimension: Dimension) -> None:
        dimension_loads.merge_dimension(
            tables[dimension], dimension, with_event_time(inputs.batches())
        )

    early_facts_df = materialize(
        with_unknown_members(inputs.batches(), inputs.fines(), read_members())
    )
    run_concurrently(spark, merge_late_members, DIMENSIONS)
    return _select_resolution_columns(
        resolve_late_members(early_facts_df, read_members())
    )
