"""Ticket reports by vehicle. Facts are pre-aggregated per vehicle to avoid data skew from fleet plates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    least,
    quarter,
    row_number,
    sequence,
    unix_date,
    when,
)

from curbstar.functions.measures import (
    cast_total,
    safe_divide,
    ticket_rollup_aggregates,
    ticket_aggregates,
    total,
)
from curbstar.functions.times import to_calendar_date
from curbstar.operators.joins import lookup_join
from curbstar.operators.numbering import add_exclusive_prefix_sum
from curbstar.operators.totals import with_grand_total
from curbstar.star.dimensions import ISSUER, VEHICLE
from curbstar.storage.scratch import materialize

PLATE = list(VEHICLE.natural_key)


def by_body_type(
    facts: DataFrame, vehicles: DataFrame, key: Sequence[str] = VEHICLE.natural_key
) -> DataFrame:
    """Aggregate tickets, vehicles and fines by body type, joining the vehicle dimension on ``key``."""
    per_vehicle = (
        facts.groupBy(*key).agg(*ticket_aggregates()).join(vehicles, list(key))
    )
    tickets_agg, fines_agg = ticket_rollup_aggregates()
    totals = per_vehicle.groupBy("vehicle_body_type").agg(
        tickets_agg, count("*").alias("vehicles"), fines_agg
    )
    with_total = with_grand_total(totals, "tickets", "all_tickets")
    return with_total.select(
        *totals.columns,
        safe_divide(col("tickets"), col("all_tickets")).alias("ticket_share"),
    )


def build_dashboard_cube(
    facts: DataFrame,
    vehicles: DataFrame,
    issuers: DataFrame,
    vehicle_key: Sequence[str] = VEHICLE.natural_key,
    issuer_key: Sequence[str] = ISSUER.natural_key,
) -> DataFrame:
    """Build a cube of tickets, distinct vehicles and fines over quarter, agency and body type.

    A distinct count in a cube would shuffle every vehicle eight times. Instead, one row per vehicle is
    flagged in each group of each grouping set, so the cube only has to sum the flags.
    """
    agencies = materialize(issuers.select(*issuer_key, "issuing_agency"))
    salt_columns = ["summons_number", "event_time", *vehicle_key]
    vehicle_totals = (
        lookup_join(
            facts.drop("issuing_agency"), agencies, issuer_key, spread_by=salt_columns
        )
        .groupBy(*vehicle_key, quarter("event_time").alias("quarter"), "issuing_agency")
        .agg(*ticket_aggregates())
        .join(vehicles, list(vehicle_key))
    )

    def is_first(*columns: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*vehicle_key, *columns).orderBy(
                    "quarter", "issuing_agency"
                )
            )
            == 1
        )

    flags = {
        "overall": is_first(),
        "in_quarter": is_first("quarter"),
        "in_agency": is_first("issuing_agency"),
    }
    dimensions = {
        "by_quarter": "quarter",
        "by_agency": "issuing_agency",
        "by_body_type": "vehicle_body_type",
    }
    counts = [
        count("*").alias("in_both"),
        *(count_if(flag).alias(flag) for flag in flags),
    ]
    totals = (
        vehicle_totals.withColumns(flags)
        .groupBy(*dimensions.values())
        .agg(*counts, *ticket_rollup_aggregates())
    )
    cube = totals.cube(*dimensions.values()).agg(
        *(
            (grouping(column) == 0).alias(grouping_flag)
            for grouping_flag, column in dimensions.items()
        ),
        *(F.sum(flag).alias(flag) for flag in ["in_both", *flags]),
        *ticket_rollup_aggregates(),
    )
    distinct_vehicles = (
        when(col("by_quarter") & col("by_agency"), col("in_both"))
        .when(col("by_quarter"), col("in_quarter"))
        .when(col("by_agency"), col("in_agency"))
        .otherwise(col("overall"))
    )
    return cube.select(
        *dimensions,
        *dimensions.values(),
        "tickets",
        distinct_vehicles.alias("vehicles"),
        "total_fines",
    )


def find_repeat_offenders(
    facts: DataFrame,
    min_tickets: int = 5,
    window_days: int = 30,
    key: Sequence[str] = VEHICLE.natural_key,
) -> DataFrame:
    """Find vehicles with at least ``min_tickets`` in any ``window_days`` consecutive days, and their peak window."""
    daily = facts.groupBy(
        *key, unix_date(to_calendar_date("event_time")).alias("day")
    ).agg(*ticket_aggregates())
    window = Window.partitionBy(*key)
    rolling_count = F.sum("tickets").over(
        window.orderBy("day").rangeBetween(1 - window_days, 0)
    )
    with_peak = daily.withColumn("in_span", rolling_count).withColumn(
        "peak_tickets", F.max("in_span").over(window)
    )
    peak_end = F.min(when(col("in_span") == col("peak_tickets"), col("day")))
    return (
        with_peak.filter(col("peak_tickets") >= min_tickets)
        .groupBy(*key, "peak_tickets")
        .agg(
            date_from_unix_date(peak_end).alias("peak_end"), *ticket_rollup_aggregates()
        )
    )


def find_double_tickets(facts: DataFrame) -> DataFrame:
    """Find multiple summonses for the same vehicle, violation and day, and total the fines beyond the first."""
    group_keys = [*PLATE, "violation_code", "ticket_date"]
    double_tickets = (
        facts.withColumn("ticket_date", to_calendar_date("event_time"))
        .groupBy(*group_keys)
        .agg(
            count_distinct("summons_number").alias("summons_count"),
            F.min("summons_number").alias("first_summons"),
            count_distinct(*ISSUER.natural_key).alias("officers"),
            F.max("fine_amount").alias("fine_amount"),
        )
        .filter("summons_count > 1")
    )
    extra_fines = cast_total((col("summons_count") - 1) * col("fine_amount"))
    return double_tickets.withColumn("extra_fines", extra_fines).drop("fine_amount")


def compute_fine_concentration(facts: DataFrame, num_bands: int = 100) -> DataFrame:
    """Split vehicles into quantile bands by descending fines and return each band's total and cumulative share.

    This avoids a global sort of vehicles. Vehicles with the same total occupy consecutive positions, so each
    distinct amount is exploded into the bands that its position range overlaps.
    """
    histogram = (
        facts.groupBy(*PLATE)
        .agg(total("fine_amount").alias("amount"))
        .groupBy("amount")
        .count()
    )
    ranges = add_exclusive_prefix_sum(histogram, [desc("amount")], "count", "ahead")
    ranges = ranges.withColumn("fleet", ranges.agg(F.sum("count")).scalar())

    def get_band(position: str) -> Column:
        return expr(f"int(({position}) * {num_bands:d} div fleet) + 1")

    def get_band_end(band: str) -> Column:
        return expr(f"(({band}) * fleet + {num_bands - 1:d}) div {num_bands:d}")

    exploded = ranges.withColumn(
        "band", explode(sequence(get_band("ahead"), get_band("ahead + count - 1")))
    )
    overlap = least(expr("ahead + count"), get_band_end("band")) - greatest(
        "ahead", get_band_end("band - 1")
    )
    non_empty = exploded.filter(overlap > 0)
    totals = non_empty.groupBy("band").agg(
        F.sum(overlap).alias("vehicles"),
        total(overlap * col("amount")).alias("total_fines"),
        F.min("amount").alias("min_fines"),
    )
    cumulative_window = Window.orderBy("band")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = safe_divide(
        F.sum("total_fines").over(cumulative_window),
        F.sum("total_fines").over(global_window),
    )
    return totals.withColumn("cumulative_share", share)
