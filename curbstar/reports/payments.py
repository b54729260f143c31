"""Fine recovery reports.

Each summons number is one *bill*, however many fact rows share it, so duplicate facts do not affect the results.
Bills and payments are both aggregated per summons before they are joined.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    when,
)

from curbstar.functions.measures import cast_total, or_zero, safe_divide, total
from curbstar.functions.times import (
    to_calendar_date,
    month_index,
    start_of_day,
    year_and_month,
)
from curbstar.schemas import SUMMONS

# Inclusive upper bound of each aging bucket, in days. Older bills go in OLDEST_BUCKET.
AGING_BUCKETS = {"1-30": 30, "31-90": 90, "91-180": 180, "181-365": 365}
OLDEST_BUCKET = "366+"


def bills(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per summons with its earliest event time (``issued``) and maximum ``fine`` (0 if null)."""
    return facts.groupBy(SUMMONS).agg(
        F.min("event_time").alias("issued"),
        cast_total(F.max("fine_amount")).alias("fine"),
        *extra_aggs,
    )


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Deduplicate ledger entries by ``payment_id``."""
    return payments.dropDuplicates(["payment_id"])


def sum_payments_by_summons(payments: DataFrame) -> DataFrame:
    """Return the number of ``payments`` and the amount ``paid``, net of refunds, per summons."""
    by_summons = deduplicate_payments(payments).groupBy(SUMMONS)
    return by_summons.agg(count("*").alias("payments"), total("amount").alias("paid"))


def _with_recovery(bills_df: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``recovered``: each bill's net payments, clamped between 0 and its fine."""
    recovered = least(greatest("paid", lit(0)), "fine")
    return bills_df.join(sum_payments_by_summons(payments), SUMMONS, "left").withColumn(
        "recovered", recovered
    )


def recovery_by_agency(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return billed, recovered and outstanding amounts per agency. Requires ``issuing_agency``."""
    bills_df = bills(facts, F.max("issuing_agency").alias("issuing_agency"))
    return (
        _with_recovery(bills_df, payments)
        .groupBy("issuing_agency")
        .agg(
            count("*").alias("bills"),
            total("fine").alias("billed"),
            total("recovered").alias("recovered"),
            total(col("fine") - col("recovered")).alias("outstanding"),
        )
        .withColumn("recovery_rate", safe_divide(col("recovered"), col("billed")))
    )


def aging_report(
    facts: DataFrame, payments: DataFrame, closing_date: datetime.date
) -> DataFrame:
    """Summarize open bills by aging bucket, using only bills and payments dated before the closing date."""
    cutoff = start_of_day(closing_date)
    bills_at_cutoff = _with_recovery(
        bills(facts).filter(col("issued") < cutoff),
        payments.filter(col("paid_at") < cutoff),
    )
    age = datediff(cutoff.cast("date"), to_calendar_date("issued"))
    bucket = coalesce(
        *(when(age <= limit, label) for label, limit in AGING_BUCKETS.items()),
        lit(OLDEST_BUCKET),
    )
    return (
        bills_at_cutoff.withColumn("balance", col("fine") - col("recovered"))
        .filter("balance > 0")
        .groupBy(bucket.alias("age_band"))
        .agg(
            count("*").alias("open_bills"),
            total("fine").alias("billed"),
            total("balance").alias("balance"),
        )
    )


def recovery_curve(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the amount received and cumulative recovery rate per monthly cohort, by months since issue."""
    cohort_keys = ["year", "month"]
    monthly_payments = deduplicate_payments(payments).groupBy(
        SUMMONS, month_index("paid_at").alias("paid_month")
    )
    joined = bills(facts).join(
        monthly_payments.agg(F.sum("amount").alias("amount")), SUMMONS, "left"
    )
    # A bill has one row per payment month, or one row if it has no payments. Count its fine on the first row only.
    is_first_row = (
        row_number().over(Window.partitionBy(SUMMONS).orderBy("paid_month")) == 1
    )
    month_offset = col("paid_month") - month_index("issued")
    monthly_totals = (
        joined.withColumns(year_and_month("issued"))
        .withColumn("fine", when(is_first_row, col("fine")))
        .groupBy(
            *cohort_keys,
            when(month_offset < 0, 0).otherwise(month_offset).alias("months_after"),
        )
        .agg(F.sum("fine").alias("fine"), total("amount").alias("received"))
    )
    cohort_window = Window.partitionBy(*cohort_keys)
    curve = monthly_totals.select(
        *cohort_keys,
        "months_after",
        cast_total(F.sum("fine").over(cohort_window)).alias("billed"),
        "received",
        cast_total(F.sum("received").over(cohort_window.orderBy("months_after"))).alias(
            "received_to_date"
        ),
    )
    rate = safe_divide(col("received_to_date"), col("billed"))
    return curve.filter("months_after IS NOT NULL").withColumn("recovery_rate", rate)


def reconcile_ledger(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the fine, payments and reconciliation status of every summons in the facts or the ledger."""
    charges = facts.groupBy(SUMMONS).agg(
        F.max("fine_amount").alias("fine_amount"), count("*").alias("facts")
    )
    joined = charges.join(sum_payments_by_summons(payments), SUMMONS, "full")
    fine = col("fine_amount")
    paid = cast_total("paid")
    status = (
        when(isnull("facts"), "no_ticket")
        .when(fine.isNull(), "unpriced")
        .when(paid == fine, "settled")
        .when(paid <= 0, "unpaid")
        .when(paid < fine, "underpaid")
        .otherwise("overpaid")
    )
    return joined.select(
        SUMMONS,
        fine,
        or_zero("payments").alias("payments"),
        paid.alias("paid"),
        status.alias("status"),
    )
