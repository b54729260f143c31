"""Monetary aggregates and ratios with consistent null and zero handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

from curbstar.schemas import TOTAL


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def cast_total(amount: Column | str) -> Column:
    """Cast an amount to the type used for report totals, replacing null with 0."""
    return or_zero(amount).cast(TOTAL)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return cast_total(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def ticket_aggregates() -> list[Column]:
    """Return ticket count and total fines aggregates. Tickets with a null fine are counted but add 0 to the total."""
    return [count("*").alias("tickets"), total("fine_amount").alias("total_fines")]


def ticket_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up ticket count and total fines from pre-aggregated rows."""
    return [
        F.sum("tickets").alias("tickets"),
        total("total_fines").alias("total_fines"),
    ]
