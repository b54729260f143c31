"""Test reports on a small synthetic ticket dataset against manually calculated results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from curbstar.quality import queries as quality
from curbstar.reports import queries as reports
from tests.support import PRICES, DataSet, to_multiset, ticket

OCTOBER, NOVEMBER = "10/01/2022", "11/01/2022"
# Violation code 1 has a fine of 50, code 2 has a fine of 0, and code 9 is missing from the price list.
YEARLY_TICKETS = [
    ticket(1, plate_id="A", vehicle_body_type="VAN", issuing_agency="POL"),
    ticket(1, plate_id="A", vehicle_body_type="VAN", issuing_agency="POL"),
    ticket(
        2,
        plate_id="A",
        vehicle_body_type="VAN",
        issuing_agency="POL",
        issue_date=OCTOBER,
    ),
    ticket(
        3, plate_id="B", vehicle_body_type="VAN", issuing_agency="TRF", issuer_code=200
    ),
    ticket(4, plate_id="C", issuing_agency="POL", violation_code=9),
]
BATCH_TICKETS = [
    ticket(3, batch_no=1, plate_id="B", issuer_code=200),
    ticket(5, batch_no=1, plate_id="B"),
    ticket(6, batch_no=1, plate_id="D", issue_date=NOVEMBER),
    ticket(7, batch_no=2, plate_id="D", issue_date=NOVEMBER, violation_code=2),
    ticket(8, batch_no=2, plate_id=None, issue_date=NOVEMBER),
]
# Each entry is (payment ID, summons number, payment month in 2022, amount).
LEDGER = [
    (1, 1, 7, 20),
    (1, 1, 7, 20),
    (2, 1, 9, 30),
    (3, 3, 6, 60),
    (4, 2, 11, 10),
    (5, 99, 7, 5),
    (6, None, 7, 1),
]
LEDGER += [(7, 5, 8, 50), (8, 5, 9, -50)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    payments = [
        {
            "payment_id": payment_id,
            "summons_number": summons,
            "paid_at": datetime(2022, month, 20),
            "amount": Decimal(amount),
        }
        for payment_id, summons, month, amount in LEDGER
    ]
    tables = {
        "tickets": YEARLY_TICKETS,
        "ticket_batches": BATCH_TICKETS,
        "violation_fines": PRICES,
        "fine_payments": payments,
    }
    return DataSet.create(tmp_path_factory.mktemp("worked"), **tables).folder


def test_cube_counts_distinct_vehicles_per_cell(spark, folder):
    cube_df = reports.tickets_cube(spark, folder)

    def get_cells(*group_columns):
        grouping_flags = {
            "quarter": "by_quarter",
            "issuing_agency": "by_agency",
            "vehicle_body_type": "by_body_type",
        }
        predicate = " AND ".join(
            f"{flag} = {column in group_columns}"
            for column, flag in grouping_flags.items()
        )
        return set(
            to_multiset(
                cube_df.filter(predicate),
                *group_columns,
                "tickets",
                "vehicles",
                "total_fines",
            )
        )

    assert get_cells() == {(4, 3, 150)}
    assert get_cells("quarter") == {(3, 3, 3, 100), (4, 1, 1, 50)}
    assert get_cells("issuing_agency") == {("POL", 3, 2, 100), ("TRF", 1, 1, 50)}
    assert get_cells("vehicle_body_type") == {("VAN", 3, 2, 150), (None, 1, 1, 0)}
    assert get_cells("quarter", "issuing_agency") == {
        (3, "POL", 2, 2, 50),
        (3, "TRF", 1, 1, 50),
        (4, "POL", 1, 1, 50),
    }
    assert cube_df.count() == 1 + 2 + 2 + 2 + 3 + 3 + 3 + 4


def test_fine_concentration_assigns_three_vehicles_to_evenly_spaced_percentiles(
    spark, folder
):
    expected = [(1, 1, 100, 100, 100 / 150), (34, 1, 50, 50, 1.0), (67, 1, 0, 0, 1.0)]
    assert to_multiset(reports.fine_concentration(spark, folder)) == Counter(expected)


def test_recovery_counts_early_payment_in_month_zero(spark, folder):
    expected = [
        (2022, 7, 0, 100, 80, 80, 0.8),
        (2022, 7, 2, 100, 30, 110, 1.1),
        (2022, 10, 1, 50, 10, 10, 0.2),
    ]
    assert to_multiset(reports.recovery_by_issue_month(spark, folder)) == Counter(
        expected
    )


def test_reconciliation_covers_all_statuses(spark, folder):
    assert to_multiset(reports.payment_reconciliation(spark, folder)) == Counter(
        [
            (1, 50, 2, 50, "settled"),
            (2, 50, 1, 10, "underpaid"),
            (3, 50, 1, 60, "overpaid"),
            (4, None, 0, 0, "unpriced"),
            (5, 50, 2, 0, "unpaid"),
            (6, 50, 0, 0, "unpaid"),
            (7, 0, 0, 0, "settled"),
            (99, None, 1, 5, "no_ticket"),
            (None, None, 1, 1, "no_ticket"),
        ]
    )


def test_ticket_is_late_when_its_month_is_already_loaded(spark, folder):
    expected = [
        (1, 2022, 7, 2, 1, 1, 0),
        (1, 2022, 11, 1, 0, 0, 1),
        (2, 2022, 11, 1, 0, 1, 0),
    ]
    assert to_multiset(quality.late_ticket_report(spark, folder)) == Counter(expected)


def test_batch_key_match_counts_matched_new_and_absent_keys(spark, folder):
    assert to_multiset(quality.batch_key_match(spark, folder)) == Counter(
        [
            (1, "vehicle", 1, 1, 2, 4),
            (1, "violation", 1, 0, 1, 2),
            (1, "issuer", 2, 0, 0, 2),
            (1, "time", 1, 1, 1, 3),
            (2, "vehicle", 1, 1, 3, 5),
            (2, "violation", 1, 1, 1, 3),
            (2, "issuer", 1, 0, 1, 2),
            (2, "time", 1, 0, 2, 3),
        ]
    )
