"""Approximate aggregations using sketches whose size does not grow with the data."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    expr,
    from_json,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from curbstar.functions.times import to_calendar_date
from curbstar.reports.payments import bills
from curbstar.schemas import INT, SUMMONS, schema_of
from curbstar.star.dimensions import VEHICLE
from curbstar.star.staging import all_not_null
from curbstar.storage.tables import TableSpec

VEHICLE_SKETCHES = TableSpec(
    "vehicle_sketches",
    schema_of(violation_precinct=INT, year=INT, month=INT, sketch=BinaryType()),
)

# 2**13 registers: about 4 KB per sketch, with a standard error of 1.2%.
_SKETCH_BITS = 13
_SKETCH_GROUP = ["violation_precinct", "year", "month"]
# The quantile rank error is at most 1 / 2,000 of the row count.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of the row count.
_COUNT_ERROR_FACTOR = 3.5
_MERGE_FAN_IN = 512


def sketch_vehicles(timestamped_tickets: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of one delivery's vehicles per precinct and month.

    Append them to a ``VEHICLE_SKETCHES`` table. Merging sketches acts as a set union, so a vehicle is counted
    once even if it, or the whole delivery, is added again.
    """
    valid_tickets = timestamped_tickets.filter(
        all_not_null([*VEHICLE.natural_key, "violation_precinct"])
    )
    sketch = hll_sketch_agg(xxhash64(*VEHICLE.natural_key), _SKETCH_BITS)
    return valid_tickets.groupBy(*_SKETCH_GROUP).agg(sketch.alias("sketch"))


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles at each ``depth``: 0 overall, 1 by precinct, 2 by precinct and month."""
    grouped = sketches.groupingSets(
        [[], ["violation_precinct"], _SKETCH_GROUP], *_SKETCH_GROUP
    )
    estimates = grouped.agg(
        (2 - grouping("violation_precinct") - grouping("month")).alias("depth"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("vehicles"),
    )
    return estimates.select("depth", *_SKETCH_GROUP, "vehicles")


def estimate_days_to_pay(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of days to first payment for each fine amount."""
    first_payments = (
        payments.filter("amount > 0")
        .groupBy(SUMMONS)
        .agg(F.min("paid_at").alias("paid_at"))
    )
    paid_bills = bills(facts).join(first_payments, SUMMONS)
    paid_bills = paid_bills.withColumn(
        "wait", datediff(to_calendar_date("paid_at"), to_calendar_date("issued"))
    ).filter("wait >= 0")
    quantiles = percentile_approx("wait", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return paid_bills.groupBy(
        col("fine").cast(facts.schema["fine_amount"].dataType).alias("fine_amount")
    ).agg(
        count("*").alias("bills"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def estimate_frequent_plates(tickets: DataFrame, share: float = 0.001) -> DataFrame:
    """Find heavy hitters: every vehicle with more than ``share`` of the rows, and none with less than half that.

    A single scan builds a sketch per task, and the sketches are merged in two stages, so no plate rows are shuffled.
    The count error is at most ``share / 4`` of the row count.
    """
    max_tracked = ceil(_COUNT_ERROR_FACTOR / (share / 4))
    top_k = ceil(2 / share)
    plates = tickets.filter(all_not_null(VEHICLE.natural_key)).select(
        to_json(array(*VEHICLE.natural_key)).alias("plate"),
        (spark_partition_id() % _MERGE_FAN_IN).alias("merge_group"),
    )
    partial_sketches = plates.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(plate, {max_tracked})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant key so that empty tasks skip the merge, which fails when it receives no sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_plates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
    )
    plate = from_json("item", "array<string>")
    return top_plates.filter(col("count") > 0.75 * share * col("total_rows")).select(
        *(plate[index].alias(name) for index, name in enumerate(VEHICLE.natural_key)),
        col("count").alias("row_estimate"),
        "total_rows",
    )
