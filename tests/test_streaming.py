import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_timestamp

from curbstar import schemas
from curbstar.plans.loads import build_star
from curbstar.streaming import jobs, queries
from curbstar.streaming.runner import append_to_folder, read_stream
from curbstar.streaming.sightings import deduplicate_arrow_batches
from tests.support import (
    to_multiset,
    get_executed_plan,
    ticket,
    tickets,
    values,
    write_parquet,
)

STATEFUL_JOBS = {
    "staged_batch_rows": lambda tickets_df, payments_df, fines, home: jobs.stage_continuously(
        tickets_df, fines, home
    ),
    "daily_fines": lambda tickets_df, payments_df, fines, home: jobs.track_daily_fines(
        tickets_df, fines, home
    ),
    "vehicle_state": lambda tickets_df, payments_df, fines, home: jobs.track_vehicles(
        tickets_df, home
    ),
    "payments_within_30_days": lambda tickets_df, payments_df, fines, home: jobs.match_payments(
        tickets_df, payments_df, home
    ),
}


class LandingDirectory:
    """A streaming source directory to which tests add files atomically."""

    def __init__(self, spark, folder, schema=schemas.TICKET_BATCHES):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def deliver(self, rows):
        staging_path = self.folder / "_unfinished"
        write_parquet(staging_path, rows, self.schema)
        staging_path.rename(self.folder / f"{time.time_ns()}.parquet")

    def stream(self):
        return read_stream(self.spark, str(self.folder), self.schema)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "inbox")


def test_arrow_batches_are_deduplicated_without_shuffle(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key"
    input_df = spark.range(0, 60_000, numPartitions=2).selectExpr("id", key_expr)
    deduplicated_df = deduplicate_arrow_batches(input_df, ["key"])
    key_counts = to_multiset(deduplicated_df, "key")
    assert key_counts.keys() == to_multiset(input_df, "key").keys()
    assert max(key_counts.values()) == 6
    assert to_multiset(deduplicated_df) <= to_multiset(input_df)
    assert "Exchange" not in get_executed_plan(deduplicated_df)


def test_streaming_load_recovers_from_failure_and_loads_late_records_once(
    spark, inbox, star, fines
):
    build_star(star, tickets(spark, ticket(1)), fines)

    def create_job():
        return jobs.load_continuously(inbox.stream(), fines, star)

    inbox.deliver([ticket(2, batch_no=1)])
    interrupted_job = replace(create_job(), after_commit=lambda: None)
    assert values(interrupted_job.catch_up(), "summons_number") == [1]
    assert values(create_job().catch_up(), "summons_number") == [1, 2]
    inbox.deliver([ticket(2, batch_no=1), ticket(3, batch_no=1)])
    assert values(create_job().catch_up(), "summons_number") == [1, 2, 3]
    inbox.deliver([ticket(4, batch_no=None)])
    assert values(create_job().catch_up(), "summons_number") == [1, 2, 3, 4]


def test_stream_reads_batch_numbers_from_partition_directories(spark, home, tmp_path):
    write_parquet(
        tmp_path / "inbox" / "batch_no=7" / "part.parquet", [ticket(1)], schemas.TICKETS
    )
    stream_df = read_stream(spark, str(tmp_path / "inbox"), schemas.TICKET_BATCHES)
    assert values(append_to_folder(stream_df, home).catch_up(), "batch_no") == [7]


def test_aggregates_recover_from_failure_without_double_counting(inbox, home, fines):
    def create_job():
        return jobs.track_daily_fines(inbox.stream(), fines, home)

    inbox.deliver([ticket(1)])
    assert values(create_job().catch_up(), "total_fines") == [50]
    inbox.deliver([ticket(1), ticket(2)])
    assert values(
        replace(create_job(), after_commit=lambda: None).catch_up(), "total_fines"
    ) == [50]
    inbox.deliver([ticket(3)])
    assert values(create_job().catch_up(), "total_fines") == [150]
    assert values(create_job().catch_up(), "total_fines") == [150]


@pytest.mark.parametrize("spec", ["daily_fines", "vehicle_state"])
def test_aggregates_keep_all_rows_when_clock_moves_backward(
    spark, inbox, home, fines, monkeypatch, spec
):
    for run_number, now in enumerate(["2030-01-01", "2020-01-01", "2020-01-01"], 1):
        monkeypatch.setattr(F, "current_timestamp", lambda: to_timestamp(lit(now)))
        inbox.deliver(
            [
                ticket(
                    run_number, plate_id=str(run_number), issuing_agency=str(run_number)
                )
            ]
        )
        assert (
            STATEFUL_JOBS[spec](inbox.stream(), None, fines, home).catch_up().count()
            == run_number
        )
    assert sorted(path.name for path in Path(home.path).rglob("arrival=*")) == [
        "arrival=0",
        "arrival=1",
        "arrival=2",
    ]


def test_earlier_batches_are_not_replayed_after_star_rebuild(spark, inbox, star, fines):
    def run_load():
        return values(
            jobs.load_continuously(inbox.stream(), fines, star).catch_up(),
            "summons_number",
        )

    build_star(star, tickets(spark, ticket(1)), fines)
    inbox.deliver([ticket(2, batch_no=1)])
    assert run_load() == [1, 2]
    build_star(star, tickets(spark, ticket(9)), fines)
    assert run_load() == [9]
    inbox.deliver([ticket(2, batch_no=1)])
    assert run_load() == [2, 9]


def test_streaming_writes_one_file_for_small_month_partition(inbox, home, fines):
    inbox.deliver(map(ticket, range(200)))
    assert (
        len(
            jobs.stage_continuously(inbox.stream(), fines, home).catch_up().inputFiles()
        )
        == 1
    )


def test_payment_join_spreads_skewed_key_across_tasks(spark, inbox, home, tmp_path):
    payments_source = LandingDirectory(spark, tmp_path / "ledger", schemas.PAYMENTS)
    inbox.deliver([ticket(1)])
    payments_source.deliver(
        {"payment_id": payment_id, "summons_number": 1, "paid_at": datetime(2022, 7, 5)}
        for payment_id in range(400)
    )
    rows_per_file = to_multiset(
        jobs.match_payments(inbox.stream(), payments_source.stream(), home).catch_up(),
        "_metadata.file_path",
    )
    assert rows_per_file.total() == 400
    assert max(rows_per_file.values()) < 300


def test_running_stream_keeps_output_table_up_to_date(inbox, home):
    job = jobs.track_vehicles(inbox.stream(), home)
    pending_tickets = [
        ticket(1, vehicle_color="RED"),
        ticket(2, vehicle_color="BLUE", issue_date="07/05/2022"),
    ]
    observed_colors = []
    deadline = time.monotonic() + 120

    def publish_and_write_next_ticket():
        job.after_commit()
        observed_colors.extend(values(job.result(), "vehicle_color"))
        if pending_tickets:
            inbox.deliver([pending_tickets.pop(0)])

    inbox.deliver([pending_tickets.pop(0)])
    instrumented_job = replace(job, after_commit=publish_and_write_next_ticket)
    instrumented_job.follow(
        1, until=lambda: "BLUE" in observed_colors or time.monotonic() > deadline
    )
    assert observed_colors == ["RED", "BLUE"]
