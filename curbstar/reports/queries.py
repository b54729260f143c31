"""Report queries that run directly on the raw tables in a data folder, without persisting a star schema."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbstar.functions.times import apply_am_pm
from curbstar.reports import (
    estimates,
    officers,
    payments,
    periods,
    vehicles,
    violations,
)
from curbstar.sources.inputs import Inputs
from curbstar.star.dimensions import ISSUER, VEHICLE, Dimension
from curbstar.star.staging import (
    fact_rows,
    filter_loadable,
    with_fine_amount,
    ticket_time,
    with_event_time,
)
from curbstar.storage.scratch import new_scratch_folder
from curbstar.storage.tables import Table

CLOSING_DATE = datetime.date(2023, 10, 1)


def _build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows with fine amounts from the yearly ticket file."""
    inputs = Inputs(spark, data_dir)
    return with_fine_amount(fact_rows(inputs.tickets()), inputs.fines())


def _build_facts_with_duplicates(inputs: Inputs, tickets: DataFrame) -> DataFrame:
    """Build fact rows with fine amounts, skipping deduplication, for reports that count distinct summons numbers."""
    return with_fine_amount(filter_loadable(tickets), inputs.fines())


def _members(spark: SparkSession, data_dir: str, dimension: Dimension) -> DataFrame:
    return dimension.members(with_event_time(Inputs(spark, data_dir).tickets()))


def event_time_with_meridiem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's event time before and after applying its AM/PM marker."""
    times = (
        Inputs(spark, data_dir)
        .tickets()
        .select("summons_number", "issue_date", "violation_time")
    )
    with_time = times.distinct().withColumn("event_time", ticket_time())
    return with_time.withColumn(
        "clock_time", apply_am_pm(col("event_time"), col("violation_time"))
    )


def tickets_by_time_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets and fines by year, quarter, month and weekday."""
    return periods.summarize_by_month_and_weekday(_build_facts(spark, data_dir))


def tickets_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets and fines by weekday and AM/PM-adjusted hour, zero-filling hours without tickets."""
    return periods.summarize_by_weekday_and_hour(_build_facts(spark, data_dir))


def daily_ticket_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ticket counts per precinct, with a seven-day moving average and year-to-date fines."""
    return periods.daily_trend(_build_facts(spark, data_dir))


def year_over_year_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each violation's monthly ticket count with the same month of the prior year, across all deliveries."""
    return periods.year_over_year(filter_loadable(Inputs(spark, data_dir).deliveries()))


def tickets_by_officer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tickets, fines and activity per officer, with an overall rank."""
    return officers.summarize_by_officer(
        _build_facts(spark, data_dir), _members(spark, data_dir, ISSUER)
    )


def fines_rollup_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tickets and fines by agency, command and squad, with a grand total."""
    return officers.roll_up_by_command(
        _build_facts(spark, data_dir), _members(spark, data_dir, ISSUER)
    )


def top_officers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten officers by total fines for each month."""
    return officers.top_per_month(_build_facts(spark, data_dir))


def officer_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each officer's tickets into shifts, split at gaps over two hours, with ticket and fine totals."""
    return officers.sessionize_shifts(_build_facts(spark, data_dir))


def issuer_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each officer's history of agency, command and squad assignments from all deliveries."""
    return officers.build_assignment_history(
        with_event_time(Inputs(spark, data_dir).deliveries())
    )


def tickets_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tickets, vehicles and fines by body type."""
    return vehicles.by_body_type(
        _build_facts(spark, data_dir), _members(spark, data_dir, VEHICLE)
    )


def tickets_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard cube of totals over quarter, agency and body type."""
    return vehicles.build_dashboard_cube(
        _build_facts(spark, data_dir),
        _members(spark, data_dir, VEHICLE),
        _members(spark, data_dir, ISSUER),
    )


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles with five or more tickets in any 30-day window."""
    return vehicles.find_repeat_offenders(_build_facts(spark, data_dir))


def double_ticketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles ticketed more than once for one violation on one day, and the fines at stake."""
    inputs = Inputs(spark, data_dir)
    return vehicles.find_double_tickets(
        _build_facts_with_duplicates(inputs, inputs.tickets())
    )


def fine_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of fines by vehicle percentile (top 1%, top 2% and so on)."""
    return vehicles.compute_fine_concentration(_build_facts(spark, data_dir))


def fines_by_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each violation's total fines, description and share of all fines."""
    return violations.summarize_by_violation(_build_facts(spark, data_dir))


def top_violations_per_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's five most ticketed violations, with their lift over the citywide share."""
    return violations.top_violations(fact_rows(Inputs(spark, data_dir).tickets()))


def top_streets_per_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each precinct's ten most ticketed streets."""
    return violations.top_streets(_build_facts(spark, data_dir))


def fines_recovered_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fine recovery by issuing agency."""
    inputs = Inputs(spark, data_dir)
    return payments.recovery_by_agency(
        _build_facts_with_duplicates(inputs, inputs.tickets()), inputs.payments()
    )


def recovery_by_issue_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative fine recovery curve for each issue month."""
    inputs = Inputs(spark, data_dir)
    return payments.recovery_curve(
        _build_facts_with_duplicates(inputs, inputs.tickets()), inputs.payments()
    )


def unpaid_fines_aging(
    spark: SparkSession, data_dir: str, closing_date: datetime.date = CLOSING_DATE
) -> DataFrame:
    """Summarize outstanding fines from all deliveries by aging bucket, as of the closing date."""
    inputs = Inputs(spark, data_dir)
    return payments.aging_report(
        _build_facts_with_duplicates(inputs, inputs.deliveries()),
        inputs.payments(),
        closing_date,
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each summons with the ledger as settled, unpaid, underpaid, overpaid, unpriced or missing a ticket."""
    inputs = Inputs(spark, data_dir)
    return payments.reconcile_ledger(
        _build_facts_with_duplicates(inputs, inputs.deliveries()), inputs.payments()
    )


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches for each delivery, then estimate distinct vehicle counts from the sketches alone."""
    table = Table(new_scratch_folder(spark, "sketches"), estimates.VEHICLE_SKETCHES)
    for batch_no, tickets in Inputs(spark, data_dir).each_delivery():
        table.append(
            estimates.sketch_vehicles(with_event_time(tickets)), f"batch-{batch_no}"
        )
    return estimates.estimate_distinct_vehicles(table.read())


def approx_days_to_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of days to payment by fine size."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_days_to_pay(
        _build_facts_with_duplicates(inputs, inputs.tickets()), inputs.payments()
    )


def approx_frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the most frequent plates in the raw tickets, such as fleet and placeholder plates."""
    return estimates.estimate_frequent_plates(Inputs(spark, data_dir).tickets())
