"""Ticket reports by violation and location.

Unpartitioned windows run only over aggregates whose size is bounded by the number of codes and precincts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, struct, when

from curbstar.functions.measures import (
    safe_divide,
    ticket_rollup_aggregates,
    ticket_aggregates,
)
from curbstar.functions.text import tidy
from curbstar.operators.ranking import top_k_per_group

_PRECINCT = "violation_precinct"


def summarize_by_violation(facts: DataFrame) -> DataFrame:
    """Return each violation code's total fines and share of all fines. Requires ``violation_description``.

    ``description`` is the code's shortest non-null description, and ``fine_amount`` is its maximum fine.
    """
    description = col("violation_description")
    subtotals = facts.groupBy("violation_code", description, "fine_amount").agg(
        *ticket_aggregates()
    )
    shortest = F.min(
        when(
            description.isNotNull(),
            struct(length(description), description.alias("text")),
        )
    )
    tickets_agg, fines_agg = ticket_rollup_aggregates()
    totals = subtotals.groupBy("violation_code").agg(
        shortest["text"].alias("description"),
        tickets_agg,
        F.max("fine_amount").alias("fine_amount"),
        fines_agg,
    )
    return totals.withColumn(
        "fine_share",
        safe_divide(
            col("total_fines"), F.sum("total_fines").over(Window.partitionBy())
        ),
    )


def top_violations(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return each precinct's ``k`` most ticketed codes. A ``lift`` above 1 means the code is overrepresented there."""
    counts = facts.groupBy(_PRECINCT, "violation_code").agg(count("*").alias("tickets"))
    precinct_share = safe_divide(
        col("tickets"), F.sum("tickets").over(Window.partitionBy(_PRECINCT))
    )
    total_tickets = F.sum("tickets").over(Window.partitionBy())
    city_share = safe_divide(
        F.sum("tickets").over(Window.partitionBy("violation_code")), total_tickets
    )
    shares = (
        counts.withColumn("city_share", city_share)
        .withColumn("precinct_share", precinct_share)
        .withColumn("lift", col("precinct_share") / col("city_share"))
    )
    top_k = top_k_per_group(shares, [_PRECINCT], [desc("tickets"), "violation_code"], k)
    return top_k.select(
        _PRECINCT, "place", "violation_code", "tickets", "precinct_share", "lift"
    )


def top_streets(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return each precinct's ``k`` most ticketed streets, normalizing case and whitespace in street names."""
    subtotals = facts.groupBy(_PRECINCT, "street_name").agg(*ticket_aggregates())
    streets = subtotals.groupBy(_PRECINCT, tidy("street_name").alias("street")).agg(
        *ticket_rollup_aggregates()
    )
    top_k = top_k_per_group(
        streets.filter("street IS NOT NULL"),
        [_PRECINCT],
        [desc("tickets"), "street"],
        k,
    )
    return top_k.select(_PRECINCT, "place", "street", "tickets", "total_fines")
