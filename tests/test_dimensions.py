from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, raise_error, udf

from curbstar.operators.merge import upsert
from curbstar.operators.numbering import fill_keys
from curbstar.plans import dimension_queries as queries
from curbstar.plans.dimension_loads import (
    write_dimension_draft,
    history_spec,
    merge_dimension,
    update_history,
)
from curbstar.sources.inputs import Inputs
from curbstar.star.dimensions import DIMENSIONS, ISSUER, TIME, VEHICLE, VIOLATION
from curbstar.star.facts import resolve_late_members, with_unknown_members
from curbstar.star.staging import with_event_time
from curbstar.storage.scratch import materialize
from curbstar.storage.tables import Table
from tests.support import (
    to_multiset,
    get_executed_plan,
    simulate_executor_loss,
    ticket,
    tickets,
    values,
)


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (queries.stage_tickets, "stage_tickets"),
        (queries.vehicle_history, "vehicle_history"),
        (queries.assign_surrogate_keys, "ordered_vehicle_keys"),
    ],
)
def test_job_matches_sql_spec(spark, data, job, spec):
    data.assert_meets_spec(job(spark, data.folder), "plans", spec)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (queries.dim_vehicle, "vehicle"),
        (queries.dim_violation, "violation"),
        (queries.dim_issuer, "issuer"),
        (queries.dim_time, "time"),
    ],
)
def test_initial_dimension_has_expected_members_and_dense_keys(spark, data, job, name):
    members_df = job(spark, data.folder)
    data.assert_meets_spec(
        members_df.drop(f"{name}_sk"), "plans", f"initial_{name}_members"
    )
    keys = values(members_df, f"{name}_sk")
    assert keys == list(range(1, len(keys) + 1))


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (queries.merge_dim_vehicle, "vehicle"),
        (queries.merge_dim_violation, "violation"),
        (queries.merge_dim_issuer, "issuer"),
        (queries.append_dim_time, "time"),
    ],
)
def test_merge_preserves_existing_keys_and_continues_sequence(spark, data, job, name):
    members_df = job(spark, data.folder)
    key_column = f"{name}_sk"
    data.assert_meets_spec(
        members_df.drop(key_column, "initial_sk"), "plans", f"merged_{name}_members"
    )
    rows = sorted(members_df.collect(), key=lambda row: row[key_column])
    assert [row[key_column] for row in rows] == list(range(1, len(rows) + 1))
    assert [row.first_batch for row in rows] == sorted(row.first_batch for row in rows)
    assert all(
        row.initial_sk == (row[key_column] if row.first_batch == 0 else None)
        for row in rows
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (queries.replace_dim_vehicle, "vehicle"),
        (queries.replace_dim_violation, "violation"),
        (queries.replace_dim_issuer, "issuer"),
    ],
)
def test_surrogate_keys_restart_for_each_snapshot(spark, data, job, name):
    snapshots_df = job(spark, data.folder)
    key_column = f"{name}_sk"
    data.assert_meets_spec(snapshots_df.drop(key_column), "plans", f"{name}_snapshots")
    keys_by_batch = defaultdict(list)
    for row in snapshots_df.collect():
        keys_by_batch[row.batch_no].append(row[key_column])
    assert all(
        sorted(keys) == list(range(1, len(keys) + 1)) for keys in keys_by_batch.values()
    )


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (queries.fact_with_unknown_members, "unresolved_dimensions"),
        (queries.repair_unknown_members, "dimensions_with_null_keys"),
    ],
)
def test_unresolved_keys_reference_unknown_member(spark, data, job, spec):
    facts_df = job(spark, data.folder)
    key_columns = {dimension.name: dimension.surrogate_key for dimension in DIMENSIONS}
    data.assert_meets_spec(facts_df.drop(*key_columns.values()), "plans", spec)
    for row in facts_df.collect():
        assert all(
            row[key] == -1 if name in row.unresolved else row[key] >= 1
            for name, key in key_columns.items()
        )


def test_early_arriving_facts_have_correct_keys_before_and_after_repair(
    spark, awkward, home
):
    inputs = Inputs(spark, awkward.folder)
    tables = {dim: Table(home, dim.table) for dim in DIMENSIONS}

    def read_dimensions():
        return {dimension: table.read() for dimension, table in tables.items()}

    def assert_keys_match(facts_df):
        for dimension, dimension_df in read_dimensions().items():
            columns = [*dimension.natural_key, dimension.surrogate_key]
            key_lookup = {
                row[:-1]: row[-1]
                for row in to_multiset(dimension_df, *columns)
                if None not in row
            }
            assert all(
                row[-1] == key_lookup.get(row[:-1], -1)
                for row in to_multiset(facts_df, *columns)
            )

    for dimension, table in tables.items():
        write_dimension_draft(
            table, dimension, with_event_time(inputs.tickets())
        ).publish()
    early_facts_df = materialize(
        with_unknown_members(inputs.batches(), inputs.fines(), read_dimensions())
    )
    assert_keys_match(early_facts_df)
    for dimension, table in tables.items():
        merge_dimension(table, dimension, with_event_time(inputs.batches()))
    assert_keys_match(
        materialize(resolve_late_members(early_facts_df, read_dimensions()))
    )


def test_merge_shuffles_only_members_present_in_batch(spark, home, monkeypatch):
    plate_ids = expr("explode(cast(sequence(1, 20000) AS array<string>))")
    initial_df = tickets(spark, ticket(1)).withColumn("plate_id", plate_ids)
    table = Table(home, VEHICLE.table)
    target_row_counts = []
    write_dimension_draft(table, VEHICLE, with_event_time(initial_df)).publish()

    def spy_upsert(target_df, *args, **kwargs):
        target_row_counts.append(target_df.count())
        return upsert(target_df, *args, **kwargs)

    monkeypatch.setattr("curbstar.plans.dimension_loads.upsert", spy_upsert)
    batch_df = tickets(
        spark, ticket(2, plate_id="7", vehicle_color="RED"), ticket(3, plate_id=None)
    )
    assert merge_dimension(table, VEHICLE, with_event_time(batch_df)) == range(
        20_001, 20_002
    )
    assert target_row_counts == [1]
    assert to_multiset(table.read(), "vehicle_color") == {("RED",): 1, (None,): 20_000}


def test_merge_reads_batch_once(spark, home):
    table = Table(home, VEHICLE.table)
    rows_read = spark.sparkContext.accumulator(0)
    write_dimension_draft(
        table, VEHICLE, with_event_time(tickets(spark, ticket(1)))
    ).publish()

    def count_read(plate_id):
        rows_read.add(1)
        return plate_id

    batch_df = with_event_time(
        tickets(spark, ticket(2, vehicle_color="RED"), ticket(3, plate_id="NEW"))
    )
    assert merge_dimension(
        table, VEHICLE, batch_df.withColumn("plate_id", udf(count_read)("plate_id"))
    ) == range(2, 3)
    assert rows_read.value == 2
    assert to_multiset(table.read(), "plate_id", "vehicle_color") == {
        ("AAA111", "RED"): 1,
        ("NEW", None): 1,
    }


def test_history_update_does_not_rewrite_closed_versions(spark, home):
    table = Table(home, history_spec(VEHICLE))
    closed_files = []
    for batch_no, color in enumerate(["RED", "BLUE", "GREEN"]):
        update_history(
            table,
            VEHICLE,
            with_event_time(tickets(spark, ticket(1, vehicle_color=color))),
            batch_no,
        )
        closed_files.append(
            {path for path in table.read().inputFiles() if "closed=1" in path}
        )
    assert closed_files[0] < closed_files[1] < closed_files[2]


def test_latest_ticket_is_selected_by_event_time_not_date_string(spark):
    tickets_df = tickets(
        spark,
        ticket(2, issue_date="12/31/2022", vehicle_color="OLD"),
        ticket(1, issue_date="06/30/2023", vehicle_color="NEW"),
    )
    assert values(VEHICLE.members(with_event_time(tickets_df)), "vehicle_color") == [
        "NEW"
    ]
    vehicle_by_date_string = replace(VEHICLE, precedence=("issue_date",))
    assert values(
        vehicle_by_date_string.members(with_event_time(tickets_df)), "vehicle_color"
    ) == ["OLD"]


def test_null_description_ranks_as_shortest(spark):
    tickets_df = tickets(
        spark, *(ticket(1, violation_description=text) for text in ["", None, "long"])
    )
    assert values(
        VIOLATION.members(with_event_time(tickets_df)), "violation_description"
    ) == [None]


def test_member_extraction_prunes_columns_and_shuffles_once(spark, sample, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = get_executed_plan(
        ISSUER.members(with_event_time(Inputs(spark, sample.folder).tickets()))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan
    assert "street_name" not in plan


def test_time_keys_increase_with_event_time(spark, awkward):
    time_rows = queries.dim_time(spark, awkward.folder).orderBy("event_time").collect()
    assert [row.time_sk for row in time_rows] == list(range(1, len(time_rows) + 1))


def test_time_dimension_append_preserves_existing_files(spark, home):
    table = Table(home, TIME.table)
    files_before = (
        write_dimension_draft(table, TIME, with_event_time(tickets(spark, ticket(1))))
        .publish()
        .read()
        .inputFiles()
    )
    batch_df = with_event_time(
        tickets(spark, ticket(2), ticket(3, violation_time="1000A"))
    )
    assert merge_dimension(table, TIME, batch_df) == range(2, 3)
    assert len(merge_dimension(table, TIME, batch_df)) == 0
    files_after = table.read().inputFiles()
    assert set(files_before) < set(files_after)
    assert len(files_after) == 2
    assert all("/year=2022/" in path and path.endswith(".orc") for path in files_after)


def test_dimension_is_rewritten_only_if_batch_changes_it(spark, home):
    table = Table(home, ISSUER.table)
    initial_version = write_dimension_draft(
        table, ISSUER, with_event_time(tickets(spark, ticket(1, issuer_squad="A")))
    ).publish()
    merge_dimension(
        table,
        ISSUER,
        with_event_time(
            tickets(spark, ticket(2, issuer_squad="A", issuing_agency="TRF"))
        ),
    )
    assert table.current().folder.path == initial_version.folder.path
    merge_dimension(table, ISSUER, with_event_time(tickets(spark, ticket(3))))
    assert values(table.read(), "issuer_squad") == [None]


def test_keys_are_stable_after_executor_loss_between_count_and_assignment(
    spark, awkward, monkeypatch
):
    expected = to_multiset(queries.merge_dim_vehicle(spark, awkward.folder))

    def fill_keys_with_executor_loss(*args):
        result = fill_keys(*args)
        simulate_executor_loss(spark)
        return result

    monkeypatch.setattr(
        "curbstar.plans.dimension_loads.fill_keys", fill_keys_with_executor_loss
    )
    assert to_multiset(queries.merge_dim_vehicle(spark, awkward.folder)) == expected


def test_failed_merge_leaves_dimension_unchanged(spark, home):
    table = Table(home, VEHICLE.table)
    rows_before = to_multiset(
        write_dimension_draft(
            table, VEHICLE, with_event_time(tickets(spark, ticket(1)))
        )
        .publish()
        .read()
    )
    failing_df = tickets(spark, ticket(2)).withColumn(
        "vehicle_make", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        merge_dimension(table, VEHICLE, with_event_time(failing_df))
    assert to_multiset(table.read()) == rows_before
