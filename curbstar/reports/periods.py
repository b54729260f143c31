"""Ticket reports by time period. All windows run over aggregates whose row count is bounded by the calendar."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    quarter,
    unix_date,
    weekday,
    year,
)

from curbstar.functions.measures import (
    cast_total,
    or_zero,
    safe_divide,
    ticket_aggregates,
)
from curbstar.functions.times import apply_am_pm, to_calendar_date, weekday_name

_HOURS_IN_DAY = 24
_DAYS_IN_WEEK = 7


def summarize_by_month_and_weekday(facts: DataFrame) -> DataFrame:
    """Aggregate tickets and fines by month and weekday, with each group's share of the year's tickets."""
    totals = facts.groupBy(
        "year",
        quarter("event_time").alias("quarter"),
        "month",
        weekday("event_time").alias("weekday"),
    ).agg(*ticket_aggregates())
    share = safe_divide(
        col("tickets"), F.sum("tickets").over(Window.partitionBy("year"))
    )
    return totals.withColumns(
        {"weekday": weekday_name(col("weekday")), "share_of_year": share}
    )


def summarize_by_weekday_and_hour(facts: DataFrame) -> DataFrame:
    """Aggregate tickets and fines for all 168 hours of the week, adjusted for AM/PM. Requires ``violation_time``."""
    hour = F.hour(apply_am_pm(col("event_time"), col("violation_time")))
    hour_of_week = (weekday("event_time") * _HOURS_IN_DAY + hour).alias("hour_of_week")
    totals = facts.groupBy(hour_of_week).agg(*ticket_aggregates())
    all_hours = facts.sparkSession.range(
        _DAYS_IN_WEEK * _HOURS_IN_DAY, numPartitions=1
    ).toDF("hour_of_week")
    return all_hours.join(totals, "hour_of_week", "left").select(
        weekday_name(floor(col("hour_of_week") / _HOURS_IN_DAY)).alias("weekday"),
        (col("hour_of_week") % _HOURS_IN_DAY).cast("int").alias("hour"),
        or_zero("tickets").alias("tickets"),
        cast_total("total_fines").alias("total_fines"),
    )


def daily_trend(facts: DataFrame) -> DataFrame:
    """Return daily totals per precinct, with a seven-day moving average and year-to-date fines.

    Days without tickets are omitted from the output.
    """
    daily_totals = facts.groupBy(
        "violation_precinct", to_calendar_date("event_time").alias("ticket_date")
    ).agg(*ticket_aggregates())
    epoch_day = unix_date("ticket_date")
    rolling_window = (
        Window.partitionBy("violation_precinct")
        .orderBy(epoch_day)
        .rangeBetween(1 - _DAYS_IN_WEEK, 0)
    )
    ytd_window = Window.partitionBy("violation_precinct", year("ticket_date")).orderBy(
        epoch_day
    )
    with_average = daily_totals.withColumn(
        "week_average", F.sum("tickets").over(rolling_window) / _DAYS_IN_WEEK
    )
    return with_average.withColumn(
        "fines_to_date", cast_total(F.sum("total_fines").over(ytd_window))
    )


def year_over_year(facts: DataFrame) -> DataFrame:
    """Compare each violation's monthly distinct summons count with the same month of the prior year."""
    monthly_counts = facts.groupBy("violation_code", "year", "month").agg(
        count_distinct("summons_number").alias("tickets")
    )
    prior_year_window = (
        Window.partitionBy("violation_code", "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    with_prior_year = monthly_counts.withColumn(
        "prior_tickets", or_zero(F.sum("tickets").over(prior_year_window))
    )
    prior_tickets = col("prior_tickets")
    return with_prior_year.withColumn(
        "growth", safe_divide(col("tickets") - prior_tickets, prior_tickets)
    )
