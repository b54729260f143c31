"""Reports on the officers who issue tickets.

All cameras share one issuer code, so the data can be heavily skewed toward one "officer". Every report
therefore aggregates before any join or window function.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    floor,
    grouping_id,
    lag,
    lead,
    struct,
)

from curbstar.functions.measures import (
    safe_divide,
    ticket_rollup_aggregates,
    ticket_aggregates,
)
from curbstar.functions.times import apply_am_pm, to_calendar_date, epoch_minutes
from curbstar.operators.joins import lookup_join
from curbstar.operators.numbering import add_exclusive_prefix_sum
from curbstar.operators.ranking import deduplicate_by_key, top_k_per_group
from curbstar.star.dimensions import ISSUER
from curbstar.star.staging import all_not_null
from curbstar.storage.scratch import materialize

OFFICER_KEY = list(ISSUER.natural_key)
_CHAIN_OF_COMMAND = ["issuing_agency", "issuer_command", "issuer_squad"]


def summarize_by_officer(
    facts: DataFrame, issuers: DataFrame, join_keys: Sequence[str] = ISSUER.natural_key
) -> DataFrame:
    """Return each officer's unit, tickets, fines and active days, with an overall rank by ticket count.

    ``join_keys`` are the columns used to join the facts to the issuers.
    """
    daily_totals = facts.groupBy(*join_keys, to_calendar_date("event_time")).agg(
        *ticket_aggregates(),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    activity = daily_totals.groupBy(*join_keys).agg(
        *ticket_rollup_aggregates(),
        count("*").alias("active_days"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    measures = activity.drop(*join_keys).columns
    officers = materialize(
        issuers.join(activity, list(join_keys)).select(
            *OFFICER_KEY, *_CHAIN_OF_COMMAND, *measures
        )
    )
    rank_offsets = add_exclusive_prefix_sum(
        officers.groupBy("tickets").count(), [desc("tickets")], "count", "ahead"
    )
    ranks = rank_offsets.select("tickets", (col("ahead") + 1).alias("ticket_rank"))
    return lookup_join(officers, ranks, ["tickets"]).select(
        *officers.columns, "ticket_rank"
    )


def roll_up_by_command(
    facts: DataFrame, issuers: DataFrame, join_keys: Sequence[str] = ISSUER.natural_key
) -> DataFrame:
    """Roll up officers, tickets and fines at each ``depth``: 0 overall, 1 by agency, 2 by command, 3 by squad."""
    officers = (
        facts.groupBy(*join_keys)
        .agg(*ticket_aggregates())
        .join(issuers, list(join_keys))
    )
    depth = len(_CHAIN_OF_COMMAND) - bit_count(grouping_id())
    totals = officers.rollup(*_CHAIN_OF_COMMAND).agg(
        depth.alias("depth"), count("*").alias("officers"), *ticket_rollup_aggregates()
    )
    return totals.select(
        "depth", *_CHAIN_OF_COMMAND, "officers", "tickets", "total_fines"
    )


def top_per_month(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` officers by total fines in each month, with their share of the month's fines."""
    month_cols = ["year", "month"]
    totals = facts.groupingSets(
        [month_cols, [*month_cols, *OFFICER_KEY]], *month_cols, *OFFICER_KEY
    ).agg((grouping_id() > 0).alias("is_month"), *ticket_aggregates())
    # The monthly subtotal row ranks first, so the share needs a window over only k + 1 rows.
    top_rows = top_k_per_group(
        totals, month_cols, [desc("is_month"), desc("total_fines"), *OFFICER_KEY], k + 1
    )
    month_fines = first("total_fines").over(
        Window.partitionBy(*month_cols).orderBy("place")
    )
    with_share = top_rows.withColumn(
        "month_share", safe_divide(col("total_fines"), month_fines)
    )
    return with_share.filter(~col("is_month")).select(
        *month_cols,
        (col("place") - 1).alias("place"),
        *OFFICER_KEY,
        "tickets",
        "total_fines",
        "month_share",
    )


def sessionize_shifts(facts: DataFrame, max_gap_minutes: int = 120) -> DataFrame:
    """Sessionize each officer's tickets into shifts by AM/PM-adjusted time. Requires ``violation_time``.

    A gap longer than ``max_gap_minutes`` starts a new shift. No such gap fits inside a time bucket of that
    length, so tickets are pre-aggregated per bucket and only the buckets are sorted.
    """
    adjusted_facts = facts.withColumn(
        "clock", apply_am_pm(col("event_time"), col("violation_time"))
    )
    buckets = adjusted_facts.groupBy(
        *OFFICER_KEY, floor(epoch_minutes("clock") / (max_gap_minutes + 1))
    ).agg(
        F.min("clock").alias("start"), F.max("clock").alias("end"), *ticket_aggregates()
    )
    officer_window = Window.partitionBy(*OFFICER_KEY).orderBy("start")
    gap = epoch_minutes("start") - lag(epoch_minutes("end")).over(officer_window)
    return (
        buckets.withColumn("opens", gap > max_gap_minutes)
        .withColumn("shift", count_if("opens").over(officer_window))
        .groupBy(*OFFICER_KEY, "shift")
        .agg(
            F.min("start").alias("shift_start"),
            F.max("end").alias("shift_end"),
            *ticket_rollup_aggregates(),
        )
        .drop("shift")
    )


def build_assignment_history(timestamped_tickets: DataFrame) -> DataFrame:
    """Derive each officer's assignment periods (agency, command and squad) from raw tickets with ``event_time``.

    Each day is assigned to the unit with the most summonses, so a one-off entry error does not start a new period.
    """
    unit_counts = (
        timestamped_tickets.filter(all_not_null(OFFICER_KEY))
        .groupBy(
            *OFFICER_KEY,
            to_calendar_date("event_time").alias("day"),
            *_CHAIN_OF_COMMAND,
        )
        .agg(count_distinct("summons_number").alias("summonses"))
    )
    daily_units = deduplicate_by_key(
        unit_counts, [*OFFICER_KEY, "day"], ["summonses"], _CHAIN_OF_COMMAND
    )
    officer_window = Window.partitionBy(*OFFICER_KEY).orderBy("day")
    unit = struct(*_CHAIN_OF_COMMAND)
    periods = (
        daily_units.withColumn("moved", unit != lag(unit).over(officer_window))
        .withColumn("period", count_if("moved").over(officer_window))
        .groupBy(*OFFICER_KEY, *_CHAIN_OF_COMMAND, "period")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").alias("active_days"),
        )
    )
    next_date = lead("first_date").over(
        Window.partitionBy(*OFFICER_KEY).orderBy("period")
    )
    return periods.withColumn("next_date", next_date).drop("period")
