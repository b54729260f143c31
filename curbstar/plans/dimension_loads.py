"""Strategies for building and updating dimension tables from timestamped tickets."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import BooleanType

from curbstar.operators.merge import (
    merge_scd2,
    split_by_keys,
    merge_snapshot,
    find_new_rows,
    upsert,
)
from curbstar.operators.numbering import KeyAssignment, fill_keys
from curbstar.schemas import INT, schema_of
from curbstar.star.dimensions import Dimension
from curbstar.storage.scratch import cached
from curbstar.storage.tables import Table, TableSpec, Version

MIN_MEMBERS_PER_FILE = 100_000

_CURRENT_PARTITION = (0,)


@contextmanager
def _assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, start_after: int = 0
) -> Iterator[KeyAssignment]:
    """Yield the members with surrogate keys. The input is cached because it is counted before it is numbered."""
    with cached(members):
        yield fill_keys(
            members,
            dimension.natural_key,
            dimension.surrogate_key,
            start_after,
            dimension.key_slices(),
        )


def write_dimension_draft(
    table: Table, dimension: Dimension, tickets: DataFrame
) -> Version:
    """Write the dimension from scratch as an unpublished version, with surrogate keys starting at 1."""
    with _assign_surrogate_keys(dimension.members(tickets), dimension) as assignment:
        return table.draft(assignment.rows, last_key=assignment.last_key)


def merge_dimension(table: Table, dimension: Dimension, tickets: DataFrame) -> range:
    """Merge a batch into the stored dimension and return the surrogate keys of the inserted members.

    Existing members keep their key and take the batch's attributes, so stored facts remain valid.
    The merge is idempotent: repeating a batch writes nothing. Members absent from the batch are
    copied between files without being shuffled or cached. The batch is read once.
    """
    existing_df = table.read()
    incoming_df = dimension.members(tickets)
    natural_key = dimension.natural_key
    max_key = last_key(table, dimension)
    if dimension.append_only:
        with _assign_surrogate_keys(
            find_new_rows(existing_df, incoming_df, natural_key), dimension, max_key
        ) as assignment:
            if assignment.added:
                table.append(assignment.rows)
    else:
        with cached(incoming_df), split_by_keys(
            existing_df, incoming_df, natural_key
        ) as (candidates_df, unaffected_df):
            merged_df = upsert(
                candidates_df, incoming_df, natural_key, dimension.fixed, flag="changed"
            )
            with _assign_surrogate_keys(merged_df, dimension, max_key) as assignment:
                if assignment.added or not merged_df.filter("changed").isEmpty():
                    output_df = unaffected_df.unionByName(
                        assignment.rows.drop("changed")
                    )
                    table.replace(
                        _limit_output_files(output_df, assignment.last_key),
                        last_key=assignment.last_key,
                    )
    return range(max_key + 1, assignment.last_key + 1)


def last_key(table: Table, dimension: Dimension) -> int:
    """Return the highest surrogate key ever assigned in the dimension, including keys of deleted members."""
    recorded_key = table.properties().get("last_key")
    if recorded_key is not None and not dimension.append_only:
        return recorded_key
    (max_stored_key,) = table.read().agg(F.max(dimension.surrogate_key)).first()
    return max(recorded_key or 0, max_stored_key or 0)


def overwrite_members(table: Table, dimension: Dimension, members: DataFrame) -> None:
    """Overwrite the dimension with a subset of its members. Keys of removed members are never reused."""
    max_key = last_key(table, dimension)
    table.replace(_limit_output_files(members, max_key), last_key=max_key)


def _limit_output_files(members: DataFrame, member_count: int) -> DataFrame:
    """Coalesce the output so that repeated rewrites do not accumulate small files."""
    return members.coalesce(1 + member_count // MIN_MEMBERS_PER_FILE)


def snapshot_spec(dimension: Dimension) -> TableSpec:
    """Return the spec of the table written by :func:`snapshot_dimension`."""
    return replace(
        dimension.table,
        schema=schema_of(dimension.table.schema, was_known=BooleanType()),
    )


def snapshot_dimension(
    table: Table, dimension: Dimension, tickets: DataFrame
) -> Version:
    """Overwrite the dimension with the batch's matched and new members, reassigning surrogate keys.

    Use this for feeds where every delivery is a full snapshot. Absent members are dropped and keys
    change, so facts that reference the previous snapshot must be rebuilt.
    """
    incoming_df = dimension.members(tickets)
    existing_df = table.read() if table.exists() else incoming_df.limit(0)
    with _assign_surrogate_keys(
        merge_snapshot(
            existing_df, incoming_df, dimension.natural_key, dimension.fixed
        ),
        dimension,
    ) as assignment:
        return table.replace(assignment.rows)


def history_spec(dimension: Dimension) -> TableSpec:
    """Return the spec of the SCD Type 2 table written by :func:`update_history`."""
    schema = schema_of(
        dimension.member_schema,
        version_no=INT,
        from_batch=INT,
        to_batch=INT,
        closed=INT,
    )
    return TableSpec(f"{dimension.name}_history", schema, partition_by=("closed",))


def update_history(
    table: Table, dimension: Dimension, tickets: DataFrame, batch_no: int
) -> None:
    """Add an SCD Type 2 version for each member whose attributes changed. Each batch is applied once.

    Only the partition of current versions is rewritten. Newly closed versions are appended to the closed partition.
    """
    incoming_df = dimension.members(tickets)
    natural_key = dimension.natural_key
    current_df = (
        table.read_partitions([_CURRENT_PARTITION])
        if table.exists()
        else table.spec.no_rows(table.spark)
    )
    with split_by_keys(current_df, tickets, natural_key) as (
        candidates_df,
        unaffected_df,
    ):
        versions_df = merge_scd2(
            candidates_df.drop("closed"), incoming_df, natural_key, batch_no
        )
        output_df = versions_df.withColumn(
            "closed", isnotnull("to_batch").cast(INT)
        ).unionByName(unaffected_df)
        table.replace_partitions(
            output_df, [_CURRENT_PARTITION], f"batch-{batch_no}", rebalance=False
        )
