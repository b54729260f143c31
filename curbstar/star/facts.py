"""Build the fact table by replacing the natural keys of staged tickets with dimension surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when

from curbstar import schemas
from curbstar.functions.times import year_and_month
from curbstar.operators.copies import FINGERPRINT_COLUMNS, with_fingerprint
from curbstar.operators.joins import lookup_joins
from curbstar.schemas import SUMMONS
from curbstar.star.dimensions import DIMENSIONS, KEY_COLUMNS, Dimension
from curbstar.star.staging import with_fine_amount, ticket_time, with_event_time
from curbstar.storage.tables import TableSpec

FACTS = TableSpec("fact_tickets", schemas.FACT_TICKETS, partition_by=("year", "month"))
UNKNOWN_MEMBER = -1
SURROGATE_KEYS = tuple(dimension.surrogate_key for dimension in DIMENSIONS)
# A few narrow columns that form a nearly unique key for fact rows.
FACT_IDENTITY = ("summons_number", *SURROGATE_KEYS)

Members = Mapping[Dimension, DataFrame]

# Ticket columns omitted from the fact table. They are needed only for deduplication.
_DROPPED_COLUMNS = [
    name
    for name in schemas.TICKET_COLUMNS
    if name not in (*FACTS.schema.names, *KEY_COLUMNS)
]


def build_facts(
    tickets: DataFrame, fines: DataFrame, members: Members, sparse: bool = False
) -> DataFrame:
    """Build the fact rows for one batch. Tickets with a null in a natural key match no member and are dropped.

    Set ``sparse`` when the batch references only a subset of the members, to avoid shuffling the rest.
    """
    return _resolve_surrogate_keys(tickets, fines, members, "inner", sparse).selectExpr(
        *FACTS.schema.names
    )


def with_unknown_members(
    tickets: DataFrame, fines: DataFrame, members: Members
) -> DataFrame:
    """Return all staged tickets with their natural and surrogate keys, using -1 for unknown members.

    ``unresolved`` lists the late-arriving dimensions for :func:`resolve_late_members` to backfill.
    """
    return _mark_unknown(_resolve_surrogate_keys(tickets, fines, members, "left"))


def resolve_late_members(facts: DataFrame, members: Members) -> DataFrame:
    """Retry the surrogate key lookup for unresolved rows in the stored output of :func:`with_unknown_members`."""
    is_resolved = col("unresolved") == ""
    unresolved = facts.filter(~is_resolved).drop(*SURROGATE_KEYS)
    backfilled = lookup_joins(
        unresolved, _build_key_lookups(members), "left", key_source=unresolved
    )
    return facts.filter(is_resolved).unionByName(_mark_unknown(backfilled))


def with_members(
    facts: DataFrame,
    members: Members,
    identity: Sequence[str] = FACT_IDENTITY,
    sparse: bool = False,
) -> DataFrame:
    """Join stored facts to their dimensions by surrogate key to add natural keys and attributes."""
    lookups = {
        (dimension.surrogate_key,): dim_df.drop(*FACTS.partition_by)
        for dimension, dim_df in members.items()
    }
    return lookup_joins(
        facts.drop(*KEY_COLUMNS),
        lookups,
        "inner",
        facts,
        spread_by=identity,
        sparse=sparse,
    )


def _resolve_surrogate_keys(
    tickets: DataFrame,
    fines: DataFrame,
    members: Members,
    how: str,
    sparse: bool = False,
) -> DataFrame:
    """Return staged tickets with fines and surrogate keys, dropping columns the fact table does not need.

    The dropped columns are reduced to a fingerprint before the first shuffle. Passthrough columns are packed
    into one struct, which keeps the generated code for the five joins small enough to compile.
    """
    detail_cols = [
        name
        for name in tickets.columns
        if name not in (*_DROPPED_COLUMNS, *KEY_COLUMNS)
    ]
    select_exprs = [
        *KEY_COLUMNS,
        "event_time",
        *FINGERPRINT_COLUMNS,
        f"struct({', '.join(detail_cols)}) AS details",
    ]
    df = with_fingerprint(with_event_time(tickets), _DROPPED_COLUMNS).selectExpr(
        *select_exprs
    )
    # Do not filter on event time, so scans of the other keys can skip timestamp parsing.
    key_source = tickets.withColumn("event_time", ticket_time())
    # Half the fingerprint distributes rows just as evenly, and the other half can be pruned after deduplication.
    salt_cols = [*KEY_COLUMNS, "event_time", "details", FINGERPRINT_COLUMNS[0]]
    df = lookup_joins(
        df,
        _build_key_lookups(members),
        how,
        key_source,
        salt_cols,
        distinct_within=[SUMMONS],
        sparse=sparse,
    )
    df = with_fine_amount(df, fines).withColumns(year_and_month("event_time"))
    return df.select("*", "details.*").drop("details", *FINGERPRINT_COLUMNS)


def _build_key_lookups(members: Members) -> dict[tuple[str, ...], DataFrame]:
    return {
        dim.natural_key: members[dim].select(*dim.natural_key, dim.surrogate_key)
        for dim in DIMENSIONS
    }


def _mark_unknown(df: DataFrame) -> DataFrame:
    unresolved_dims = [
        when(isnull(dimension.surrogate_key), dimension.name)
        for dimension in DIMENSIONS
    ]
    return df.withColumn("unresolved", concat_ws(",", *unresolved_dims)).fillna(
        UNKNOWN_MEMBER, SURROGATE_KEYS
    )
