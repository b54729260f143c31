from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from curbstar import schemas
from curbstar.plans.queries import create_seeded_star
from curbstar.reports import (
    estimates,
    officers,
    payments,
    periods,
    queries,
    stored,
    vehicles,
)
from curbstar.sources.inputs import Inputs
from curbstar.star.dimensions import ISSUER, VEHICLE
from curbstar.star.staging import fact_rows, with_fine_amount
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_dataframe,
    ticket,
    tickets,
    values,
)

EXACT_REPORTS = [
    queries.event_time_with_meridiem,
    queries.tickets_by_time_of_year,
    queries.tickets_by_weekday_hour,
    queries.daily_ticket_trend,
    queries.year_over_year_tickets,
    queries.tickets_by_officer,
    queries.fines_rollup_by_agency,
    queries.top_officers_per_month,
    queries.officer_shifts,
    queries.issuer_assignment_history,
    queries.tickets_by_vehicle_type,
    queries.tickets_cube,
    queries.repeat_offenders,
    queries.double_ticketing,
    queries.fine_concentration,
    queries.fines_by_violation,
    queries.top_violations_per_precinct,
    queries.top_streets_per_precinct,
    queries.fines_recovered_by_agency,
    queries.recovery_by_issue_month,
    queries.unpaid_fines_aging,
    queries.payment_reconciliation,
]

parametrize_datasets = pytest.mark.parametrize(
    "data", ["sample", "awkward", "empty"], indirect=True
)


@parametrize_datasets
@pytest.mark.parametrize("report", EXACT_REPORTS)
def test_report_matches_reference_sql(spark, data, report):
    data.assert_meets_spec(report(spark, data.folder), "reports", report.__name__)


def test_reports_on_stored_star_match_reports_on_raw_tickets(spark, awkward):
    inputs = Inputs(spark, awkward.folder)
    star = create_seeded_star(inputs)
    facts = star.ticket_facts()
    dimensions = star.members()
    for spec, report in [
        ("tickets_by_time_of_year", periods.summarize_by_month_and_weekday(facts)),
        ("tickets_by_time_of_year", stored.by_time_of_year(star)),
        (
            "tickets_by_officer",
            officers.summarize_by_officer(facts, dimensions[ISSUER]),
        ),
        ("tickets_by_officer", stored.by_officer(star)),
        ("tickets_by_vehicle_type", vehicles.by_body_type(facts, dimensions[VEHICLE])),
        ("tickets_by_vehicle_type", stored.by_vehicle_type(star)),
        ("recovery_by_issue_month", payments.recovery_curve(facts, inputs.payments())),
    ]:
        awkward.assert_meets_spec(report, "reports", spec)


def test_report_prunes_unused_columns_before_shuffle(spark, sample, configure):
    configure("spark.sql.debug.maxToStringFields", "200")
    plan = get_executed_plan(queries.tickets_by_time_of_year(spark, sample.folder))
    plan_nodes = [
        line for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line
    ]
    assert plan_nodes
    assert not any("street_name" in node or "plate_id" in node for node in plan_nodes)


def test_shift_spans_midnight_and_splits_on_gap_over_two_hours(spark, fines):
    times = [
        ("07/04/2022", "1100P"),
        ("07/05/2022", "0100A"),
        ("07/05/2022", "0100A"),
        ("07/05/2022", "0301A"),
    ]
    rows = [
        ticket(i, issue_date=day, violation_time=time)
        for i, (day, time) in enumerate(times)
    ]
    shifts = officers.sessionize_shifts(
        with_fine_amount(fact_rows(tickets(spark, *rows)), fines)
    )
    assert to_multiset(shifts, "shift_start", "shift_end", "tickets") == Counter(
        [
            (datetime(2022, 7, 4, 23, 0), datetime(2022, 7, 5, 1, 0), 3),
            (datetime(2022, 7, 5, 3, 1), datetime(2022, 7, 5, 3, 1), 1),
        ]
    )


def test_repeat_offender_30_day_window_is_inclusive(spark, fines):
    days = {"WITHIN": [1, 2, 3, 4, 30], "BEYOND": [1, 2, 3, 4, 31]}
    rows = [
        ticket(day, plate_id=plate, issue_date=f"07/{day:02}/2022")
        for plate in days
        for day in days[plate]
    ]
    offenders = vehicles.find_repeat_offenders(
        with_fine_amount(fact_rows(tickets(spark, *rows)), fines)
    )
    assert to_multiset(offenders, "plate_id", "peak_end") == Counter(
        [("WITHIN", date(2022, 7, 30))]
    )


def test_aging_excludes_tickets_and_payments_on_or_after_cutoff(spark, fines):
    rows = [
        ticket(1),
        ticket(2, issue_date="07/03/2022"),
        ticket(3, issue_date="08/03/2022"),
    ]
    payment_rows = [
        (1, 1, datetime(2022, 8, 2, 23, 59), Decimal("20.00"), None),
        (2, 2, datetime(2022, 8, 3, 0, 0), Decimal("50.00"), None),
    ]
    facts = with_fine_amount(fact_rows(tickets(spark, *rows)), fines)
    report = payments.aging_report(
        facts, create_dataframe(spark, payment_rows, schemas.PAYMENTS), date(2022, 8, 3)
    )
    assert to_multiset(report, "age_band", "balance") == Counter(
        [("1-30", 30), ("31-90", 50)]
    )


@parametrize_datasets
def test_distinct_vehicle_estimates_are_within_tolerance(spark, data):
    exact = {
        row[:-1]: row[-1]
        for row in data.spec_rows("reports", "exact_distinct_vehicles")
    }
    estimated = {
        row[:-1]: row[-1]
        for row in queries.approx_distinct_vehicles(spark, data.folder).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[group] - count) <= 2 + 0.05 * count
        for group, count in exact.items()
    )


@parametrize_datasets
def test_days_to_pay_quantiles_are_within_one_percent_rank_error(spark, data):
    exact = dict(data.spec_rows("reports", "exact_days_to_pay"))
    rows = queries.approx_days_to_pay(spark, data.folder).collect()
    assert {row.fine_amount: row.bills for row in rows} == {
        fine: len(days_to_pay) for fine, days_to_pay in exact.items()
    }
    for row in rows:
        days_to_pay = exact[row.fine_amount]
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in days_to_pay
            assert sum(days < estimate for days in days_to_pay) <= (
                quantile + 0.01
            ) * len(days_to_pay)
            assert sum(days <= estimate for days in days_to_pay) >= (
                quantile - 0.01
            ) * len(days_to_pay)


@parametrize_datasets
def test_approx_frequent_plates_includes_heavy_hitters_and_excludes_rare_plates(
    spark, data
):
    counts = Counter(
        row
        for row in data.query("SELECT plate_id, plate_type FROM tickets")
        if None not in row
    )
    rows = queries.approx_frequent_plates(spark, data.folder).collect()
    error_bound = 0.0005 * counts.total()
    assert {row[:2] for row in rows} >= {
        plate for plate, count in counts.items() if count > 2 * error_bound
    }
    for row in rows:
        assert counts[row[:2]] >= error_bound
        assert abs(row.row_estimate - counts[row[:2]]) <= error_bound
        assert row.total_rows == counts.total()


def test_frequent_plates_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    plate_expr = "CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 900 = 1 THEN 'WARM' WHEN id % 2100 = 2 THEN 'COOL' END"
    df = spark.range(600_000).selectExpr(
        f"coalesce({plate_expr}, string(id)) AS plate_id", "'PRV' AS plate_type"
    )
    frequent_plates = estimates.estimate_frequent_plates(df)
    assert values(frequent_plates, "plate_id") == ["HOT", "WARM"]
    assert values(frequent_plates, "row_estimate") == pytest.approx(
        [667, 200_000], abs=150
    )
