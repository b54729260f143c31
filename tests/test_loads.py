from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, raise_error, spark_partition_id

from curbstar import schemas
from curbstar.operators import joins
from curbstar.plans import fact_writes, maintenance, queries
from curbstar.plans.file_loads import load_initial
from curbstar.plans.loads import BatchLoad, build_star
from curbstar.quality.integrity import check_integrity
from curbstar.sources.deliveries import ParquetDelivery
from curbstar.sources.inputs import Inputs
from curbstar.star.dimensions import ISSUER, VEHICLE
from curbstar.star.facts import build_facts
from curbstar.star.store import Star
from curbstar.star.views import create_flat_view
from tests.stops import before_each_step, stopped_before
from tests.support import (
    PRICES,
    to_multiset,
    get_executed_plan,
    create_dataframe,
    get_shuffled_columns,
    ticket,
    tickets,
    values,
    write_parquet,
)

AUGUST, SEPTEMBER = "08/01/2022", "09/01/2022"


def snapshot_tables(star):
    return [to_multiset(table.read()) for table in star.tables]


def list_month_partition_files(star, month):
    return {
        path for path in star.facts.read().inputFiles() if f"/month={month}/" in path
    }


def test_incremental_load_works_with_broadcast_disabled(spark, sample, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    sample.assert_meets_spec(
        queries.incremental_load_csv(spark, sample.folder),
        "plans",
        "initial_and_csv_facts",
    )


def test_empty_deliveries_produce_empty_star(spark, empty):
    assert queries.incremental_load_csv(spark, empty.folder).collect() == []


def test_fact_table_preserves_ticket_details(spark, awkward):
    facts = queries.fact_tickets(spark, awkward.folder)
    assert facts.schema == schemas.FACT_TICKETS
    assert all("/year=" in path and "/month=" in path for path in facts.inputFiles())
    details = facts.drop("issuer_sk", "time_sk", "vehicle_sk", "violation_sk")
    awkward.assert_meets_spec(details, "plans", "fact_details")


def test_build_facts_parses_time_once_and_uses_one_column_pruned_shuffle(
    spark, sample, configure
):
    configure("spark.sql.debug.maxToStringFields", "200")
    inputs = Inputs(spark, sample.folder)
    plan = get_executed_plan(
        build_facts(
            inputs.tickets(),
            inputs.fines(),
            queries.create_seeded_star(inputs).members(),
        )
    )
    (shuffle,) = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert "vehicle_make" not in shuffle
    assert plan.count("BroadcastHashJoin") == 5
    assert plan.count("RLIKE(issue_date") == 1


def test_deduplication_reuses_dimension_join_shuffle(spark, star, fines, configure):
    batch = tickets(
        spark,
        ticket(1),
        ticket(1),
        ticket(1, vehicle_color="RED"),
        ticket(2, plate_id=None),
    )
    build_star(star, batch, fines)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = build_facts(batch, fines, star.members())
    assert (
        sum("_fingerprint_low" in columns for columns in get_shuffled_columns(facts))
        == 1
    )
    assert "details" not in "".join(
        line
        for line in get_executed_plan(facts).splitlines()
        if "Exchange hash" in line
    )
    assert values(facts, "summons_number") == [1, 1]
    assert to_multiset(facts) == to_multiset(star.facts.read())


def test_merge_preserves_surrogate_keys_and_agency_and_skips_replayed_load(
    spark, star, fines
):
    build_star(
        star,
        tickets(spark, ticket(1, plate_id="ABSENT"), ticket(2, issuing_agency="POL")),
        fines,
    )
    keys = to_multiset(star.dimensions[VEHICLE].read(), "plate_id", "vehicle_sk")
    first_load = BatchLoad(
        star,
        tickets(spark, ticket(3, issuing_agency="TRF", issuer_squad="A")),
        fines,
        "first",
    )
    first_load.run()
    BatchLoad(
        star,
        tickets(spark, ticket(4, plate_id="NEW", issuer_squad="B")),
        fines,
        "second",
    ).run()
    first_load.run()

    assert to_multiset(
        spark.table(f"{star.database}.dim_vehicle"), "plate_id", "vehicle_sk"
    ) == keys + Counter([("NEW", 3)])
    assert to_multiset(
        star.dimensions[ISSUER].read(), "issuing_agency", "issuer_squad"
    ) == Counter([("POL", "B")])
    assert values(spark.table(f"{star.database}.fact_tickets"), "summons_number") == [
        1,
        2,
        3,
        4,
    ]
    findings = check_integrity(star.facts.read(), star.members())
    assert to_multiset(
        findings, "repeated_keys", "orphan_facts", "unused_keys"
    ) == Counter({(0, 0, 0): 4})


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (fact_writes.append_new, [(1, 7), (2, 8), (3, 9), (4, 8)]),
        (fact_writes.upsert_by_summons, [(1, 8), (2, 8), (3, 9), (4, 8)]),
        (fact_writes.replace_months, [(1, 7), (1, 8), (3, 9), (4, 8)]),
    ],
)
def test_write_policy_preserves_other_partitions_and_is_idempotent(
    spark, star, fines, policy, expected
):
    build_star(
        star,
        tickets(
            spark,
            ticket(1),
            ticket(2, issue_date=AUGUST),
            ticket(3, issue_date=SEPTEMBER),
        ),
        fines,
    )
    september_files = list_month_partition_files(star, 9)
    batch = tickets(spark, ticket(1, issue_date=AUGUST), ticket(4, issue_date=AUGUST))

    BatchLoad(star, batch, fines, "once", policy).run()
    assert to_multiset(star.facts.read(), "summons_number", "month") == Counter(
        expected
    )
    assert list_month_partition_files(star, 9) == september_files
    snapshot = snapshot_tables(star)
    BatchLoad(star, batch, fines, "twice", policy).run()
    assert snapshot_tables(star) == snapshot


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_upsert_rewrites_only_partitions_with_replaced_facts(
    spark, star, fines, configure, threshold
):
    build_star(star, tickets(spark, ticket(1), ticket(2, issue_date=AUGUST)), fines)
    july_files = list_month_partition_files(star, 7)
    august_files = list_month_partition_files(star, 8)
    BatchLoad(
        star,
        tickets(spark, ticket(3), ticket(4)),
        fines,
        "new",
        fact_writes.upsert_by_summons,
    ).run()
    assert list_month_partition_files(star, 7) > july_files

    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    BatchLoad(
        star,
        tickets(spark, ticket(3, issue_date=AUGUST)),
        fines,
        "fix",
        fact_writes.upsert_by_summons,
    ).run()
    assert to_multiset(star.facts.read(), "summons_number", "month") == Counter(
        [(1, 7), (2, 8), (3, 8), (4, 7)]
    )
    assert list_month_partition_files(star, 8) > august_files


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_append_new_filters_existing_tickets_before_building_facts(
    spark, star, fines, configure, monkeypatch, threshold
):
    build_star(
        star, tickets(spark, ticket(1), ticket(2, plate_id=None), ticket(None)), fines
    )
    batch = tickets(
        spark,
        ticket(1),
        ticket(2),
        ticket(2),
        ticket(2, house_number="5"),
        ticket(None),
    )
    build_inputs = []

    def spy_build_facts(df, *args, **kwargs):
        build_inputs.append(to_multiset(df, "summons_number"))
        return build_facts(df, *args, **kwargs)

    monkeypatch.setattr("curbstar.plans.loads.build_facts", spy_build_facts)
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    BatchLoad(star, batch, fines, "again", fact_writes.append_new).run()
    assert build_inputs == [{(2,): 3, (None,): 1}]
    assert to_multiset(star.facts.read(), "summons_number") == {
        (1,): 1,
        (2,): 2,
        (None,): 2,
    }


def test_batch_joins_only_referenced_dimension_rows(
    spark, star, fines, configure, monkeypatch
):
    build_star(
        star, tickets(spark, *(ticket(n, plate_id=str(n)) for n in range(500))), fines
    )
    original_join = joins._join_with_salts
    lookup_plates = []

    def spy_join(df, lookup, keys, *args):
        if "plate_id" in keys:
            lookup_plates.extend(values(lookup, "plate_id"))
        return original_join(df, lookup, keys, *args)

    monkeypatch.setattr(joins, "_join_with_salts", spy_join)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    BatchLoad(
        star,
        tickets(spark, ticket(500, plate_id="7"), ticket(501, plate_id="NEW")),
        fines,
        "few",
    ).run()
    assert lookup_plates == ["7", "NEW"]
    assert values(star.fact_listing().filter("summons_number >= 500"), "plate_id") == [
        "7",
        "NEW",
    ]


@pytest.mark.parametrize(
    ("policy", "august"),
    [(fact_writes.append_new, []), (fact_writes.upsert_by_summons, [7])],
)
def test_existing_facts_are_prefiltered_by_batch_keys(
    spark, star, fines, configure, monkeypatch, policy, august
):
    build_star(star, tickets(spark, *map(ticket, range(500))), fines)
    candidate_summons = []

    def spy_distinct_lookup(df, *args):
        candidate_summons.extend(values(df, "summons_number"))
        return joins.distinct_lookup(df, *args)

    monkeypatch.setattr(fact_writes, "distinct_lookup", spy_distinct_lookup)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    BatchLoad(
        star,
        tickets(spark, ticket(7, issue_date=AUGUST), ticket(500)),
        fines,
        "few",
        policy,
    ).run()
    assert candidate_summons == [7]
    assert values(star.facts.read(), "summons_number") == list(range(501))
    assert values(star.facts.read().filter("month = 8"), "summons_number") == august


@pytest.mark.parametrize("job", ["compact", "reprice", "upsert"])
def test_catalog_partitions_have_no_missing_or_duplicate_rows_during_swap(
    spark, star, fines, job
):
    batch = tickets(spark, ticket(1), ticket(2, issue_date=AUGUST))
    unaffected_ticket = ticket(5, issue_date=SEPTEMBER, violation_code=2)
    build_star(
        star,
        tickets(spark, ticket(3), ticket(4, issue_date=AUGUST), unaffected_ticket),
        fines,
    )
    BatchLoad(star, batch, fines, "more").run()
    table_name = f"{star.database}.fact_tickets"
    steps = []

    def assert_table_consistent(step):
        steps.append(step)
        spark.catalog.refreshTable(table_name)
        assert values(spark.table(table_name), "summons_number") == [1, 2, 3, 4, 5]

    run_job = {
        "compact": lambda: maintenance.compact(star),
        "reprice": lambda: maintenance.reprice(
            star, create_dataframe(spark, [(1, Decimal(7))], schemas.FINES)
        ),
        "upsert": BatchLoad(
            star, batch, fines, "again", fact_writes.upsert_by_summons
        ).run,
    }[job]
    with stopped_before(lambda step: "SET LOCATION" in step):
        run_job()
    with before_each_step(assert_table_consistent):
        run_job()
    assert sum("SET LOCATION" in step for step in steps) == 2
    assert not any("month=9" in step for step in steps)
    assert set(spark.table(table_name).inputFiles()) == set(
        star.facts.read().inputFiles()
    )


def test_star_rebuild_is_atomic(spark, star, fines):
    build_star(star, tickets(spark, ticket(1, plate_id="OLD")), fines)
    view = create_flat_view(star)
    observed_rows = set()

    def record_visible_rows(step):
        observed_rows.update(
            to_multiset(
                Star(spark, star.location.path).fact_listing(),
                "summons_number",
                "plate_id",
            )
        )
        if spark.catalog.tableExists(f"{star.database}.fact_tickets"):
            observed_rows.add(
                tuple(spark.table(view).select("summons_number", "plate_id").first())
            )

    with before_each_step(record_visible_rows):
        build_star(
            star,
            tickets(spark, ticket(2, plate_id="NEW", issue_date="01/01/2024")),
            fines,
        )
    assert observed_rows == {(1, "OLD"), (2, "NEW")}
    assert not list(Path(star.location.path).rglob("year=2022"))


def test_load_after_interrupted_rebuild_updates_catalog_and_retains_other_runs_builds(
    spark, star, fines
):
    build_star(star, tickets(spark, ticket(1, plate_id="OLD")), fines)
    first_build = star.build.folder
    reopened_star = Star(spark, star.location.path, star.database)
    with stopped_before(lambda step: step.startswith("DROP")):
        build_star(reopened_star, tickets(spark, ticket(2, plate_id="NEW")), fines)
    BatchLoad(
        reopened_star, tickets(spark, ticket(3)), fines, "next"
    ).merge_dimensions()
    assert to_multiset(
        spark.table(create_flat_view(star)), "summons_number", "plate_id"
    ) == Counter([(2, "NEW")])
    build_star(reopened_star, tickets(spark, ticket(4)), fines)
    assert [folder.path for folder in star.superseded()] == [first_build.path]


def test_catalog_dimensions_are_updated_before_facts(spark, star, fines):
    build_star(star, tickets(spark, ticket(1)), fines)
    view = create_flat_view(star)
    load = BatchLoad(
        star,
        tickets(spark, ticket(2, plate_id="NEW", issue_date="01/01/2024")),
        fines,
        "later",
    )
    load.merge_dimensions()
    assert values(spark.table(f"{star.database}.dim_vehicle"), "plate_id") == [
        "AAA111",
        "NEW",
    ]
    assert values(spark.table(f"{star.database}.dim_time"), "year") == [2022, 2024]
    assert values(spark.table(view), "plate_id") == ["AAA111"]
    load.run()
    assert values(spark.table(view), "plate_id") == ["AAA111", "NEW"]


def test_flat_view_distributes_skewed_keys_and_prunes_partitions(
    spark, star, fines, configure
):
    skewed_df = tickets(spark, ticket(0)).withColumn(
        "summons_number", expr("explode(sequence(1L, 200000L))")
    )
    build_star(
        star,
        skewed_df.union(tickets(spark, ticket(0, plate_id="RARE", issue_date=AUGUST))),
        fines,
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    flat_df = spark.table(create_flat_view(star))
    assert dict(flat_df.groupBy("plate_id").count().collect()) == {
        "AAA111": 200_000,
        "RARE": 1,
    }
    assert max(values(flat_df.groupBy(spark_partition_id()).count(), "count")) < 100_000
    assert "PartitionFilters: [isnotnull(month" in get_executed_plan(
        flat_df.filter("month = 8")
    )


def test_failed_rebuild_preserves_existing_star(spark, star, fines):
    build_star(star, tickets(spark, ticket(1)), fines)
    snapshot = snapshot_tables(star)
    failing_column = raise_error("lost").cast("string")
    with pytest.raises(Exception, match="lost"):
        build_star(
            star,
            tickets(spark, ticket(2, plate_id="B")).withColumn(
                "street_name", failing_column
            ),
            fines,
        )
    assert snapshot_tables(star) == snapshot


def test_initial_load_rejects_duplicate_codes_in_fine_lookup(
    spark, star, awkward, tmp_path
):
    fines_path = write_parquet(tmp_path / "fines.parquet", PRICES * 2, schemas.FINES)
    with pytest.raises(ValueError, match="more than once"):
        load_initial(
            star,
            ParquetDelivery(Inputs(spark, awkward.folder).path("tickets"), fines_path),
        )


def test_compaction_leaves_one_file_per_small_partition(spark, awkward):
    report = queries.compact_fact_table(spark, awkward.folder)
    awkward.assert_meets_spec(
        report.drop("files_before", "files_after"),
        "plans",
        "monthly_totals_of_all_deliveries",
    )
    assert set(values(report, "files_after")) == {1}
    assert max(values(report, "files_before")) > 1


def test_compaction_sizes_files_by_row_count_and_preserves_data(spark, star, fines):
    july_rows = [ticket(n) for n in range(50)]
    august_rows = [ticket(n, issue_date=AUGUST) for n in range(8)]
    build_star(
        star,
        tickets(spark, *july_rows, *august_rows, ticket(1, issue_date=SEPTEMBER)),
        fines,
    )
    july_august_facts = star.facts.read().filter("month < 9")
    for _ in range(4):
        star.facts.append(july_august_facts)
    rows_before = to_multiset(star.facts.read())
    september_files = list_month_partition_files(star, 9)

    report = maintenance.compact(
        star, max_files=3, min_rows_per_file=20, target_bytes=None
    )
    assert to_multiset(report, "month", "files_before", "files_after") == Counter(
        [(7, 5, 3), (8, 5, 2), (9, 1, 1)]
    )
    assert to_multiset(spark.table(f"{star.database}.fact_tickets")) == rows_before
    assert list_month_partition_files(star, 9) == september_files


def test_compaction_merges_only_undersized_files_to_target_size(spark, star, fines):
    build_star(star, tickets(spark, *map(ticket, range(50))), fines)
    july_facts = star.facts.read()
    for _ in range(3):
        star.facts.append(july_facts)
    file_bytes = july_facts.select("_metadata.file_size").first()[0]
    for target_bytes, expected_file_count in [(2 * file_bytes, 4), (3 * file_bytes, 2)]:
        report = maintenance.compact(
            star, min_rows_per_file=1, target_bytes=target_bytes
        )
        assert values(report, "files_after") == [expected_file_count]


def test_compaction_avoids_shuffle_and_swaps_partitions_only_after_all_writes_succeed(
    spark, star, fines, monkeypatch
):
    build_star(star, tickets(spark, ticket(1), ticket(2, issue_date=AUGUST)), fines)
    star.facts.append(star.facts.read())
    rows_before = to_multiset(star.facts.read())
    files_before = set(star.facts.read().inputFiles())
    original_save = DataFrameWriter.save
    shuffles = []
    failing_partitions = ["month=8"]

    def spy_save(writer, path):
        shuffles.extend(get_shuffled_columns(writer._df))
        if any(partition in path for partition in failing_partitions):
            raise InterruptedError(path)
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    with pytest.raises(InterruptedError):
        maintenance.compact(star)
    assert set(star.facts.read().inputFiles()) == files_before
    failing_partitions.clear()
    assert values(maintenance.compact(star), "files_after") == [1, 1]
    assert shuffles == []
    assert to_multiset(spark.table(f"{star.database}.fact_tickets")) == rows_before


def test_repricing_changes_only_listed_fines(spark, star, fines):
    build_star(
        star,
        tickets(
            spark, ticket(1), ticket(2, violation_code=9), ticket(3, issue_date=AUGUST)
        ),
        fines,
    )
    details = to_multiset(star.facts.read().drop("fine_amount"))
    august_files = list_month_partition_files(star, 8)
    maintenance.reprice(
        star, create_dataframe(spark, [(9, Decimal("7.00"))], schemas.FINES)
    )
    assert values(star.facts.read(), "fine_amount") == [7, 50, 50]
    assert to_multiset(star.facts.read().drop("fine_amount")) == details
    assert list_month_partition_files(star, 8) == august_files
