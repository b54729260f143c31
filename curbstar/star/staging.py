"""Stage raw tickets for loads and reports.

A batch's *staged* rows are its distinct tickets with a valid event time. Its *facts* are the staged rows
in which all six natural key columns are non-null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from curbstar.functions.evaluation import evaluate_once
from curbstar.functions.times import in_24_hour_form, parse_event_time, year_and_month
from curbstar.operators.copies import deduplicate_by_fingerprint
from curbstar.operators.joins import can_broadcast
from curbstar.schemas import TICKET_COLUMNS
from curbstar.star.dimensions import KEY_COLUMNS

_SMALL_PRICE_LIST_BYTES = 1 << 20


def ticket_time() -> Column:
    """Parse a raw ticket's event time, returning null if it is missing or invalid."""
    return parse_event_time(col("issue_date"), col("violation_time"))


def apply_am_pm(tickets: DataFrame, use_am_pm: bool) -> DataFrame:
    """If ``use_am_pm`` is set, convert times to 24-hour format using the A/P suffix (``0400P`` becomes 16:00)."""
    return (
        tickets.withColumn("violation_time", in_24_hour_form(col("violation_time")))
        if use_am_pm
        else tickets
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def with_event_time(tickets: DataFrame) -> DataFrame:
    """Add ``event_time``, ``year`` and ``month``, dropping tickets without a valid event time."""
    valid_tickets = tickets.withColumn(
        "event_time", evaluate_once(ticket_time())
    ).filter("event_time IS NOT NULL")
    return valid_tickets.withColumns(year_and_month("event_time"))


def with_fine_amount(tickets: DataFrame, fines: DataFrame) -> DataFrame:
    """Add ``fine_amount`` by violation code, or null if the code is not in ``fines``.

    The lookup table is broadcast if its files are small; otherwise Spark chooses the join strategy.
    """
    fine_lookup = fines.select(col("code").alias("_code"), "fine_amount")
    if can_broadcast(fines, _SMALL_PRICE_LIST_BYTES):
        fine_lookup = broadcast(fine_lookup)
    return tickets.join(
        fine_lookup, col("violation_code") == col("_code"), "left"
    ).drop("_code")


def stage(tickets: DataFrame, fines: DataFrame) -> DataFrame:
    """Return a batch's staged rows with all columns and their fines. Only exact duplicates are removed."""
    return with_fine_amount(with_event_time(tickets).distinct(), fines)


def filter_loadable(tickets: DataFrame) -> DataFrame:
    """Keep tickets with a valid event time and non-null natural keys. Duplicates remain, so use for distinct values."""
    return with_event_time(tickets).filter(all_not_null(KEY_COLUMNS))


def deduplicate_tickets(tickets: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Deduplicate tickets within each ``per`` group. Intended for queries that select few columns."""
    return deduplicate_by_fingerprint(
        tickets, TICKET_COLUMNS, within=["summons_number", *per]
    )


def fact_rows(tickets: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return fact rows with their original ticket columns, for reports that run without a stored star schema."""
    return deduplicate_tickets(filter_loadable(tickets), per)
