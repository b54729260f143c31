from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from curbstar import schemas
from curbstar.plans import fact_writes, maintenance, upkeep_queries
from curbstar.plans.archiving import archive_before
from curbstar.plans.loads import BatchLoad, batch_load_id, build_star
from curbstar.plans.payment_loads import list_payments, post_payments
from curbstar.plans.publishing import publish_folders
from curbstar.plans.queries import create_empty_star
from curbstar.plans.withdrawal import roll_back_batch
from curbstar.quality.integrity import check_integrity
from curbstar.specs import read_sql_file, with_shared_relations
from curbstar.star.dimensions import ISSUER, TIME, VEHICLE
from curbstar.star.facts import with_members
from curbstar.storage.tables import Table
from tests.stops import stopped_before
from tests.support import (
    to_multiset,
    create_dataframe,
    get_shuffled_columns,
    ticket,
    tickets,
    values,
)

AUGUST, SEPTEMBER = "08/01/2022", "09/01/2022"


def has_orphan_facts(star):
    return any(
        values(check_integrity(star.facts.read(), star.members()), "orphan_facts")
    )


def list_month_partition_files(star, month):
    return {
        path for path in star.facts.read().inputFiles() if f"/month={month}/" in path
    }


@pytest.mark.parametrize("data", ["awkward", "empty"], indirect=True)
@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (upkeep_queries.publish_star_folders, "published_table_summaries"),
        (upkeep_queries.load_payment_facts, "posted_and_waiting_payments"),
        (upkeep_queries.withdraw_batch, "facts_without_first_batch"),
        (upkeep_queries.archive_closed_years, "live_and_archive_row_counts"),
    ],
)
def test_job_matches_sql_spec(spark, data, job, spec):
    data.assert_meets_spec(job(spark, data.folder), "plans", spec)


def test_refreshed_reports_match_sql_specs_on_corrected_star(spark, awkward):
    reports_df = upkeep_queries.refresh_star_reports(spark, awkward.folder)
    relations_file = "corrected_star_relations"
    for (
        name
    ) in "daily_ticket_trend tickets_cube fines_rollup_by_agency repeat_offenders unpaid_fines_aging".split():
        statement = with_shared_relations(
            f"WITH {read_sql_file('plans', relations_file)} FROM ({read_sql_file('reports', name)})"
        )
        columns, _ = awkward.run_sql(statement)
        awkward.assert_equals_sql(
            reports_df.filter(reports_df.report == name).select(*columns), statement
        )


def test_published_folders_expose_only_current_rows_to_external_readers(
    spark, star, fines, home
):
    def read_with_duckdb(table, columns):
        return duckdb.sql(
            f"SELECT {columns} FROM '{home.path}/{table}/**/*.parquet' ORDER BY ALL"
        ).fetchall()

    build_star(
        star,
        tickets(
            spark, ticket(1, issue_date="01/01/2003"), ticket(2, issue_date=SEPTEMBER)
        ),
        fines,
    )
    publish_folders(star, home)
    september_files = set(Path(home.path, "fact_tickets/year=2022/month=9").iterdir())
    BatchLoad(
        star,
        tickets(spark, ticket(1, vehicle_color="RED")),
        fines,
        "fix",
        fact_writes.upsert_by_summons,
    ).run()
    with stopped_before(lambda step: step == f"{home.path}/dim_vehicle"):
        publish_folders(star, home)
    for _ in range(2):
        publish_folders(star, home)
        assert read_with_duckdb("fact_tickets", "summons_number, year, month") == [
            (1, 2022, 7),
            (2, 2022, 9),
        ]
        assert read_with_duckdb("dim_vehicle", "vehicle_color") == [("RED",)]
        assert read_with_duckdb("dim_time", "min(event_time)") == [
            (datetime(2003, 1, 1, 9, 30),)
        ]
        assert (home / "fact_tickets").list_names() == ["year=2022"]
        assert (
            set(Path(home.path, "fact_tickets/year=2022/month=9").iterdir())
            == september_files
        )


def test_payment_is_posted_exactly_once_and_never_updated(spark, star, fines):
    ids_and_summonses = [(1, 1), (1, 1), (2, 2), (3, None)]
    payment_rows = [
        (payment_id, summons, datetime(2022, 1, 1), Decimal(5), None)
        for payment_id, summons in ids_and_summonses
    ]
    payments_df = create_dataframe(spark, payment_rows, schemas.PAYMENTS)
    build_star(
        star, tickets(spark, ticket(1, plate_id="B"), ticket(1, plate_id="C")), fines
    )
    with stopped_before(lambda step: "waiting_payments" in step):
        post_payments(star, 0, payments_df)
    post_payments(star, 0, payments_df)
    BatchLoad(
        star,
        tickets(spark, ticket(1, plate_id="A"), ticket(2, plate_id="D")),
        fines,
        "later",
    ).run()
    post_payments(star, 1)
    post_payments(star, 2, payments_df)
    expected = Counter([(1, 0, "B"), (2, 1, "D"), (3, None, None)])
    assert (
        to_multiset(list_payments(star), "payment_id", "posted_batch", "plate_id")
        == expected
    )
    assert values(spark.table(f"{star.database}.fact_payments"), "payment_id") == [1, 2]


def test_post_payments_joins_dimensions_only_for_summonses_with_conflicting_facts(
    spark, star, fines, monkeypatch
):
    conflicting_tickets = [
        ticket(3, plate_id="A", issue_date=AUGUST),
        ticket(3, plate_id="C"),
        ticket(3, plate_id="B"),
    ]
    build_star(
        star,
        tickets(
            spark,
            ticket(1),
            ticket(2),
            ticket(2, house_number="5"),
            *conflicting_tickets,
        ),
        fines,
    )
    payment_rows = [
        (number, number, datetime(2022, 1, 1), Decimal(5), None)
        for number in (1, 2, 3, 4)
    ]
    joined_summonses = []

    def spy_with_members(facts_df, *args, **kwargs):
        joined_summonses.extend(values(facts_df, "summons_number"))
        return with_members(facts_df, *args, **kwargs)

    monkeypatch.setattr("curbstar.plans.payment_loads.with_members", spy_with_members)
    post_payments(star, 0, create_dataframe(spark, payment_rows, schemas.PAYMENTS))
    assert joined_summonses == [3, 3, 3]
    expected = Counter([(1, "AAA111"), (2, "AAA111"), (3, "B"), (4, None)])
    assert to_multiset(list_payments(star), "payment_id", "plate_id") == expected


def test_rollback_reverts_facts_and_attributes_without_reassigning_surrogate_keys(
    spark, star, fines
):
    batches = [
        [
            ticket(1, vehicle_color="RED"),
            ticket(9, issue_date=SEPTEMBER, plate_id="OTHER"),
        ],
        [
            ticket(1, vehicle_color="BLUE"),
            ticket(2, plate_id="GONE", issuer_code=7, issuing_agency="POL"),
        ],
        [
            ticket(
                3,
                issue_date=AUGUST,
                plate_id="LATER",
                issuer_code=7,
                issuing_agency="TRF",
            )
        ],
    ]
    batch_rows = [
        {**row, "batch_no": batch_no}
        for batch_no, batch in enumerate(batches)
        for row in batch
    ]
    batches_df = create_dataframe(spark, batch_rows, schemas.TICKET_BATCHES)
    build_star(star, tickets(spark, *batches[0]), fines)
    for batch_no in (1, 2):
        BatchLoad(
            star, tickets(spark, *batches[batch_no]), fines, batch_load_id(batch_no)
        ).run()
    maintenance.reprice(
        star, create_dataframe(spark, [(1, Decimal(60))], schemas.FINES)
    )
    original_keys = to_multiset(
        star.dimensions[VEHICLE].read(), "plate_id", "vehicle_sk"
    )
    september_files = list_month_partition_files(star, 9)

    with stopped_before(lambda step: "/dim_issuer/" in step):
        roll_back_batch(star, batches_df, 1)
    assert not has_orphan_facts(star)
    roll_back_batch(star, batches_df, 1)
    assert to_multiset(star.facts.read(), "summons_number", "fine_amount") == Counter(
        [(1, 60), (3, 60), (9, 60)]
    )
    assert original_keys - to_multiset(
        star.dimensions[VEHICLE].read(), "plate_id", "vehicle_sk"
    ) == Counter([("GONE", 3)])
    assert values(
        star.dimensions[VEHICLE].read().dropna(subset="vehicle_color"), "vehicle_color"
    ) == ["RED"]
    assert values(
        star.dimensions[ISSUER].read().filter("issuer_code = 7"), "issuing_agency"
    ) == ["TRF"]
    assert list_month_partition_files(star, 9) == september_files

    roll_back_batch(star, batches_df, 2)
    assert values(star.dimensions[ISSUER].read(), "issuer_code") == [100]
    with pytest.raises(ValueError, match="not been loaded"):
        roll_back_batch(star, batches_df, 3)


def test_rollback_shuffles_each_fact_column_once(spark, star, fines, monkeypatch):
    batches_df = create_dataframe(
        spark, [ticket(1, batch_no=0), ticket(1, batch_no=1)], schemas.TICKET_BATCHES
    )
    build_star(star, tickets(spark, ticket(1)), fines)
    BatchLoad(star, tickets(spark, ticket(1)), fines, batch_load_id(1)).run()
    original_replace_partitions = Table.replace_partitions
    shuffles = []

    def spy_replace_partitions(table, df, *args, **kwargs):
        shuffles.extend(get_shuffled_columns(df))
        original_replace_partitions(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    roll_back_batch(star, batches_df, 1)
    content_shuffles = [columns for columns in shuffles if "content" in columns]
    assert content_shuffles
    assert not any("street_name" in columns for columns in content_shuffles)
    assert to_multiset(star.facts.read(), "summons_number", "fine_amount") == Counter(
        [(1, 50)]
    )


@pytest.mark.parametrize("stop_in", ["archive", "live"])
def test_archiving_recovers_from_failure_and_never_reuses_surrogate_keys(
    spark, star, fines, stop_in
):
    archive = create_empty_star(spark)
    cutoff = date(2022, 8, 15)
    build_star(
        star,
        tickets(
            spark, ticket(3, issue_date="08/15/2022"), ticket(4, issue_date=SEPTEMBER)
        ),
        fines,
    )
    pre_cutoff_df = tickets(
        spark,
        ticket(1, plate_id="OLD"),
        ticket(2, issue_date="08/14/2022", violation_time="2359"),
    )
    BatchLoad(star, pre_cutoff_df, fines, "old").run()
    september_files = list_month_partition_files(star, 9)
    failure_path = {"archive": archive, "live": star}[stop_in].location.path

    with stopped_before(
        lambda step: step.startswith(failure_path) and ".archive_" in step
    ):
        archive_before(star, archive, cutoff)
    archive_before(star, archive, cutoff)
    assert [
        values(star_schema.fact_listing(), "summons_number")
        for star_schema in (archive, star)
    ] == [[1, 2], [3, 4]]
    assert values(star.dimensions[VEHICLE].read(), "plate_id") == ["AAA111"]
    assert list_month_partition_files(star, 9) == september_files

    BatchLoad(
        star,
        tickets(spark, ticket(5, plate_id="LATE", issue_date=AUGUST)),
        fines,
        "late",
    ).run()
    archive_before(star, archive, cutoff)
    assert values(
        spark.table(f"{archive.database}.fact_tickets"), "summons_number"
    ) == [1, 2, 5]
    assert values(archive.dimensions[VEHICLE].read(), "vehicle_sk") == [1, 2, 3]
    assert values(archive.dimensions[TIME].read(), "time_sk") == [3, 4, 5]


def test_archiving_rejects_target_that_is_not_an_archive_of_source_build(
    spark, star, fines
):
    build_star(star, tickets(spark, ticket(1)), fines)
    with pytest.raises(ValueError, match="not the archive of"):
        archive_before(star, star, date(2023, 1, 1))
