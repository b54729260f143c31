"""A denormalized star schema view for analysts. It queries the five catalog tables, so it reflects later loads."""

from pyspark.sql.functions import isnotnull

from curbstar.operators.joins import can_broadcast, find_skewed_keys
from curbstar.star.dimensions import DIMENSIONS, TICKET_DIMENSIONS, TIME, Dimension
from curbstar.star.facts import FACT_IDENTITY, FACTS
from curbstar.star.store import Star
from curbstar.storage.catalog import quote_identifier

FLAT_VIEW = "tickets_flat"

# Limits the size of the view's SQL. Any member past this limit accounts for at most 1 in 200 fact rows.
_MAX_SALTED_MEMBERS = 200


def create_flat_view(star: Star) -> str:
    """Create a view of the facts with all attributes of the four dimensions, and return its name.

    Year and month come from the fact table so that filters on them enable partition pruning.
    """
    attributes = ", ".join(
        f"{'facts' if name in FACTS.partition_by else dimension.table.name}.{name}"
        for dimension in (TIME, *TICKET_DIMENSIONS)
        for name in dimension.columns
    )
    joins = " ".join(_join_clause(star, dimension) for dimension in DIMENSIONS)
    view = quote_identifier(star.database, FLAT_VIEW)
    star.spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT facts.summons_number, facts.fine_amount, {attributes} "
        f"FROM {quote_identifier(star.database, FACTS.name)} AS facts {joins}"
    )
    return view


def _find_skewed_members(star: Star, dimension: Dimension) -> dict[int, int]:
    """Map each surrogate key that would skew a shuffle join to the number of salt buckets it needs."""
    if can_broadcast(star.dimensions[dimension].read()):
        return {}
    skewed_keys = find_skewed_keys(
        star.facts.read(), [dimension.surrogate_key], most=_MAX_SALTED_MEMBERS
    )
    return dict(skewed_keys.filter(isnotnull(dimension.surrogate_key)).collect())


def _join_clause(star: Star, dimension: Dimension) -> str:
    """Build a dimension's JOIN clause, salting currently skewed keys. Later loads affect skew but not correctness."""
    alias = dimension.table.name
    key = dimension.surrogate_key
    relation = quote_identifier(star.database, alias)
    condition = f"{alias}.{key} = facts.{key}"
    if salt_counts := _find_skewed_members(star, dimension):
        salt_cases = (
            " ".join(
                f"WHEN {member:d} THEN {count:d}"
                for member, count in salt_counts.items()
            )
            + " ELSE 1 END"
        )
        relation = f"(SELECT *, explode(sequence(0, CASE {key} {salt_cases} - 1)) AS salt FROM {relation})"
        row_hash = f"hash({', '.join(f'facts.{name}' for name in FACT_IDENTITY)})"
        condition += (
            f" AND {alias}.salt = pmod({row_hash}, CASE facts.{key} {salt_cases})"
        )
    return f"JOIN {relation} AS {alias} ON {condition}"
