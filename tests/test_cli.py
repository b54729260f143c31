"""End-to-end CLI tests using synthetic CSV files in the format a city would deliver."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import count

import pytest

from curbstar import schemas
from curbstar.cli import ANALYSES, REPORTS, main
from curbstar.plans.queries import create_empty_star
from curbstar.star.dimensions import VEHICLE
from tests.support import to_multiset, ticket, values, write_parquet

HEADER = (
    "Summons Number,Plate ID,Plate Type,Issue Date,Violation Time,Violation Code,Violation Precinct,"
    "Issuer Code,Issuer Precinct,Issuing Agency,Days Parking In Effect    ,Unregistered Vehicle?"
)
YEARLY_CSV_ROWS = [
    "1,AAA111,PRV,07/04/2022,0400P,1,10,100,10,TRF,YYYYY,0",
    "1,AAA111,PRV,07/04/2022,0400P,1,10,100,10,TRF,YYYYY,0",
    "2,BBB222,PRV,08/01/2022,0930A,15,10,100,10,TRF,YYYYY,",
    "3,BBB222,PRV,08/01/2022,1260P,1,10,100,10,TRF,YYYYY,",
    "4,cut short",
]
LATER = ["5,CCC333,TRD,08/02/2022,1000A,1,10,100,10,POL,,"]
FINE_LOOKUP_CSV = "CODE ,FINE_AMOUNT\r1,50\r2,0.00"


class CliRunner:
    """Runs CLI commands against one star schema, using a folder for input and output files."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.star = create_empty_star(spark)
        self._outputs = (str(folder / f"result-{index}") for index in count())

    def file(self, name, content):
        (self.folder / name).write_bytes(content.encode())
        return str(self.folder / name)

    def delivery(self, records):
        tickets_path = self.file("tickets.csv", "\r\n".join([HEADER, *records]))
        return [
            "--tickets",
            tickets_path,
            "--fines",
            self.file("fines.csv", FINE_LOOKUP_CSV),
        ]

    def run(self, *args):
        return main(
            [*args, "--star", self.star.location.path, "--database", self.star.database]
        )

    def result(self, *args):
        output_path = next(self._outputs)
        assert self.run(*args, "--output", output_path) == 0
        return self.spark.read.parquet(output_path)

    def seeded(self, *options):
        assert self.run("initial-load", *self.delivery(YEARLY_CSV_ROWS), *options) == 0
        return self


@pytest.fixture
def console(spark, tmp_path):
    return CliRunner(spark, tmp_path)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a runner with a preloaded star schema, shared by read-only tests."""
    return CliRunner(spark, tmp_path_factory.mktemp("loaded")).seeded()


def test_audit_accounts_for_every_record(spark, console, tmp_path):
    counts_path = str(tmp_path / "counts")
    rejects_path = str(tmp_path / "rejects")
    assert (
        main(
            [
                "audit",
                *console.delivery(YEARLY_CSV_ROWS),
                "--output",
                counts_path,
                "--rejects",
                rejects_path,
            ]
        )
        == 0
    )
    count_columns = [
        "malformed_records",
        "rows_read",
        "repeated_rows",
        "bad_time_rows",
        "fact_rows",
        "unpriced_facts",
    ]
    assert to_multiset(spark.read.parquet(counts_path), *count_columns) == Counter(
        [(1, 4, 1, 1, 2, 1)]
    )
    assert to_multiset(
        spark.read.parquet(rejects_path), "summons_number", "reason"
    ) == Counter([(3, "bad_time")])


def test_initial_load_stores_valid_records_and_quarantines_malformed_ones(
    spark, loaded
):
    facts_df = loaded.result(
        "sql",
        "SELECT summons_number, hour, fine_amount, unregistered_vehicle FROM tickets_flat",
    )
    assert to_multiset(facts_df) == Counter([(1, 4, 50, 0), (2, 9, None, None)])
    rejects_df = loaded.result("sql", "SELECT line_no, reason, line FROM csv_rejects")
    assert to_multiset(rejects_df) == Counter([(6, "field_count", "4,cut short")])
    assert spark.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_accounts_for_all_facts(loaded, name):
    report_df = loaded.result("report", name)
    assert (
        sum(values(report_df, "tickets")),
        sum(values(report_df, "total_fines")),
    ) == (2, 50)


@pytest.mark.parametrize(
    ("name", "rows"), list(zip(ANALYSES, [2, 8, 4, 0], strict=True))
)
def test_every_analysis_runs_on_stored_star_schema(loaded, name, rows):
    assert loaded.result("report", name).count() == rows


def test_reports_recovery_from_payment_ledger(loaded, tmp_path):
    payment = {
        "payment_id": 1,
        "summons_number": 1,
        "paid_at": datetime(2022, 8, 1),
        "amount": Decimal("20.00"),
    }
    payments_path = write_parquet(
        tmp_path / "ledger.parquet", [payment, payment], schemas.PAYMENTS
    )
    assert to_multiset(
        loaded.result("recovery", "--payments", payments_path)
    ) == Counter([("TRF", 2, 50, 20, 30, 0.4)])


def test_prints_result_when_no_output_path_is_given(loaded, capsys):
    assert loaded.run("check") == 0
    assert "orphan_facts" in capsys.readouterr().out


def test_true_clock_option_applies_am_pm_marker(console):
    assert values(
        console.seeded("--true-clock").result("sql", "SELECT hour FROM dim_time"),
        "hour",
    ) == [9, 16]


def test_later_loads_inherit_true_clock_setting(console):
    write_parquet(
        console.folder / "inbox" / "1.parquet",
        [ticket(7, violation_time="0500P")],
        schemas.TICKET_BATCHES,
    )
    input_args = [
        "--batches",
        str(console.folder / "inbox"),
        "--fines",
        console.file("fines.csv", FINE_LOOKUP_CSV),
    ]
    assert console.seeded("--true-clock").run("stream-load", *input_args) == 0
    assert values(console.result("sql", "SELECT hour FROM tickets_flat"), "hour") == [
        9,
        16,
        17,
    ]


def test_maintenance_commands_run_end_to_end(spark, console):
    payment = {
        "payment_id": 1,
        "summons_number": 1,
        "paid_at": datetime(2022, 8, 1),
        "amount": Decimal("20.00"),
    }
    payment_args = [
        "--payments",
        write_parquet(console.folder / "ledger.parquet", [payment], schemas.PAYMENTS),
    ]
    closing_args = ["--closing-date", "2022-08-02"]
    archive_path = console.folder / "archive"
    publish_path = console.folder / "copy"
    assert to_multiset(
        console.seeded().result("aging", *payment_args, *closing_args)
    ) == Counter([("1-30", 1, 50, 30)])
    assert console.run("refresh-reports", *payment_args, *closing_args) == 0
    assert values(
        spark.table(f"{console.star.database}.daily_ticket_trend"), "tickets"
    ) == [1, 1]
    assert console.run("load-payments", *payment_args, "--batch-no", "0") == 0
    assert (
        console.run("archive", "--archive", str(archive_path), "--before", "2022-08-01")
        == 0
    )
    paid_plates_df = console.result(
        "sql", "SELECT plate_id FROM fact_payments JOIN dim_vehicle USING (vehicle_sk)"
    )
    assert values(paid_plates_df, "plate_id") == ["AAA111"]
    assert console.run("publish", "--target", str(publish_path)) == 0
    assert values(
        spark.read.parquet(str(publish_path / "fact_tickets")), "summons_number"
    ) == [2]


def test_idempotent_load_followed_by_compaction_and_repricing(console, capsys):
    assert (
        console.seeded().run(
            "incremental-load", *console.delivery(LATER), "--load-id", "august"
        )
        == 0
    )
    assert (
        console.run(
            "incremental-load",
            "--tickets",
            "gone",
            "--fines",
            "gone",
            "--load-id",
            "august",
        )
        == 0
    )
    assert to_multiset(
        console.result("compact"), "month", "files_before", "files_after"
    ) == Counter([(7, 1, 1), (8, 2, 1)])
    assert (
        console.run(
            "reprice",
            "--fines",
            console.file("newer.csv", "CODE ,FINE_AMOUNT\n15,7.5\n"),
        )
        == 0
    )
    assert to_multiset(
        console.star.facts.read(), "summons_number", "fine_amount"
    ) == Counter([(1, 50), (2, 7.5), (5, 50)])

    capsys.readouterr()
    assert console.run("superseded") == 0
    folders = [
        line.removeprefix(f"{console.star.build.folder.path}/")
        for line in capsys.readouterr().out.splitlines()
    ]
    superseded_counts = Counter(folder.partition("/")[0] for folder in folders)
    # The batch does not change the violation or issuer dimensions, so those tables are not rewritten.
    assert superseded_counts == {"dim_vehicle": 1, "fact_tickets": 2}


def test_stream_load_applies_selected_policy(console):
    batch = [ticket(1, batch_no=1), ticket(6, batch_no=1)]
    write_parquet(console.folder / "inbox" / "1.parquet", batch, schemas.TICKET_BATCHES)
    input_args = [
        "--batches",
        str(console.folder / "inbox"),
        "--fines",
        console.file("fines.csv", FINE_LOOKUP_CSV),
    ]
    assert console.seeded().run("stream-load", *input_args, "--policy", "new-only") == 0
    assert values(console.star.facts.read(), "summons_number") == [1, 2, 6]


def test_check_fails_on_missing_dimension_member(console):
    vehicle_table = console.seeded().star.dimensions[VEHICLE]
    vehicle_table.replace(vehicle_table.read().filter("plate_id != 'AAA111'"))
    assert console.run("check") == 1


def test_incremental_load_fails_before_initial_load(console):
    with pytest.raises(FileNotFoundError, match="no table has been stored"):
        console.run(
            "incremental-load", *console.delivery(LATER), "--load-id", "too-early"
        )
