import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from curbstar.operators.components import connected_components
from curbstar.operators.conform import conform_to_schema
from curbstar.operators.copies import deduplicate_by_fingerprint
from curbstar.operators.joins import (
    distinct_lookup,
    can_broadcast,
    lookup_join,
    lookup_joins,
    salted_join,
)
from curbstar.operators.merge import merge_scd2, split_by_keys, find_new_rows, upsert
from curbstar.operators.numbering import (
    fill_keys,
    add_row_number,
    add_exclusive_prefix_sum,
)
from curbstar.operators.ranking import deduplicate_by_key, top_k_per_group
from curbstar.schemas import AMOUNT, INT, TEXT, schema_of
from curbstar.storage.scratch import cached, materialize
from tests.support import to_multiset, get_executed_plan, create_dataframe, values

TARGET_SCHEMA = schema_of(code=INT, amount=AMOUNT, note=TEXT)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing and broadcast joins so small inputs execute like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def test_conform_resolves_columns_by_name(spark):
    df = create_dataframe(
        spark,
        [("2.50", "x", "7"), (None, "y", None)],
        "AMOUNT string, extra string, Code string",
    )
    conformed = conform_to_schema(df, TARGET_SCHEMA)
    assert conformed.dtypes == [
        ("code", "int"),
        ("amount", "decimal(10,2)"),
        ("note", "string"),
    ]
    assert to_multiset(conformed) == Counter(
        [(7, Decimal("2.50"), None), (None, None, None)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("code string", "N/A"),
        ("code bigint", 2**31),
        ("code double", 2.5),
        ("amount string", "1.234"),
    ],
)
def test_conform_rejects_invalid_or_lossy_casts(spark, configure, ansi, column, value):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="value does not fit column"):
        conform_to_schema(
            create_dataframe(spark, [(value,)], column), TARGET_SCHEMA
        ).collect()


def test_conform_rejects_ambiguous_column_names(spark):
    with pytest.raises(ValueError, match="all match code"):
        conform_to_schema(
            spark.range(1).selectExpr("1 AS code", "2 AS CODE"), TARGET_SCHEMA
        )


def test_deduplicate_by_fingerprint_respects_null_positions_and_column_boundaries(
    spark,
):
    distinct_rows = [
        (1, "a", None),
        (1, None, "a"),
        (1, "a", ""),
        (1, "", "a"),
        (1, "ab", "c"),
        (1, "a", "bc"),
    ]
    df = create_dataframe(spark, distinct_rows * 3, "id int, left string, right string")
    assert to_multiset(
        deduplicate_by_fingerprint(df, df.columns, within=["id"])
    ) == Counter(distinct_rows)


def test_deduplicate_by_key_takes_attributes_from_one_row_and_breaks_ties(spark):
    rows = [
        (None, 2, None, "x"),
        (None, 1, "z", "z"),
        ("k", 1, None, "z"),
        ("k", 1, "a", None),
    ]
    deduplicated = deduplicate_by_key(
        create_dataframe(spark, rows, "key string, at int, a string, b string"),
        ["key"],
        ["at"],
        ["a", "b"],
    )
    assert to_multiset(deduplicated) == Counter([(None, None, "x"), ("k", "a", None)])


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(100).withColumn("group", col("id") % 2), ["group"], [desc("id")], 2
    )
    assert to_multiset(top_df, "id", "place") == Counter(
        [(99, 1), (97, 2), (98, 1), (96, 2)]
    )
    assert "Partial" in get_executed_plan(top_df)


def test_fill_keys_is_dense_and_independent_of_partitioning(
    spark, configure, many_tasks
):
    existing_rows = [("old", 3), ("older", 1)]
    df = create_dataframe(
        spark,
        [*existing_rows, (None, None), *((f"n{n}", None) for n in range(500))],
        "name string, key bigint",
    )
    results = []
    for num_partitions in (1, 4, 16):
        configure("spark.sql.shuffle.partitions", str(num_partitions))
        keyed = fill_keys(df.repartition(num_partitions), ["name"], "key")
        assert (keyed.added, keyed.last_key) == (501, 504)
        assert (
            "SinglePartition" not in get_executed_plan(keyed.rows)
            or num_partitions == 1
        )
        results.append(dict(keyed.rows.collect()))
    assert results[0] == results[1] == results[2]
    assert sorted(results[0].values()) == [1, *range(3, 505)]
    assert results[0].items() >= dict(existing_rows).items()


def test_add_row_number_across_partitions(spark, many_tasks):
    names = sorted(f"{n:x}" for n in range(700))
    df = create_dataframe(
        spark, [(name,) for name in [*names, None]], "name string"
    ).repartition(5)
    row_numbers = dict(add_row_number(df, ["name"], "position").collect())
    assert row_numbers == {
        name: position for position, name in enumerate([None, *names], 1)
    }


def test_add_exclusive_prefix_sum_across_partitions(spark, many_tasks):
    df = spark.range(300).selectExpr("id", "id % 7 AS count")
    prefix_sums = dict(
        add_exclusive_prefix_sum(df, [desc("id")], "count", "ahead")
        .select("id", "ahead")
        .collect()
    )
    ordered_ids = range(299, -1, -1)
    assert prefix_sums == dict(
        zip(ordered_ids, accumulate((n % 7 for n in ordered_ids), initial=0))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, many_tasks, how):
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN id END AS key"
    )
    lookup = spark.range(0, 2000, 2).selectExpr("nullif(id, 0) AS key", "-id AS found")
    salted = salted_join(df, lookup, ["key"], how, rows_per_salt=50)
    assert to_multiset(salted) == to_multiset(df.join(lookup, "key", how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, many_tasks, hot_key):
    df = spark.range(8000).selectExpr("id", f"if(id % 2 = 0, {hot_key}, id) AS key")
    joined = salted_join(
        df, spark.range(8000).toDF("key"), ["key"], "left", rows_per_salt=20
    )
    assert max(values(joined.groupBy(spark_partition_id()).count(), "count")) < 1400


@pytest.mark.parametrize("columns", [["key"], ["key", "note"]])
def test_distinct_lookup_deduplicates_before_join(spark, many_tasks, columns):
    df = (
        spark.range(900)
        .selectExpr("if(id % 3 = 0, 4, id) AS key", "id % 2 AS note")
        .select(columns)
    )
    lookup = spark.range(0, 900, 4).toDF("key")
    matched_df = distinct_lookup(df, lookup, ["key"], "left_semi")
    assert to_multiset(matched_df) == to_multiset(df.join(lookup, "key").distinct())
    plan = get_executed_plan(matched_df)
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate")


def test_only_materialized_data_within_threshold_is_broadcast(spark, configure, home):
    df = spark.range(1000)
    materialized_df = materialize(df, home)
    assert can_broadcast(materialized_df)
    assert not can_broadcast(df)
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert not can_broadcast(materialized_df)
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(df, materialized_df, ["id"])
    )


def test_small_files_with_high_row_counts_are_not_broadcast(spark, home):
    spark.range(5_000_000, numPartitions=1).write.orc(home.path)
    df = spark.read.orc(home.path)
    assert df.select("_metadata.file_size").first()[0] < 1 << 20
    assert not can_broadcast(df)


def test_lookup_joins_detects_hot_keys_for_all_joins_in_one_pass(spark, many_tasks):
    df = spark.range(600_000).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS a", "if(id % 3 > 0, 8, id) AS b", "1L AS c"
    )
    keys = spark.range(600_000)
    lookups = {
        ("a",): keys.selectExpr("id AS a", "id AS x"),
        ("b", "c"): keys.selectExpr("id AS b", "1L AS c", "id AS y"),
    }
    joined = lookup_joins(df, lookups, "inner", key_source=df)
    partition_counts = values(
        joined.groupBy(spark_partition_id()).agg(
            expr("count_if(a = x AND b = y) AS rows")
        ),
        "rows",
    )
    assert sum(partition_counts) == 600_000
    assert max(partition_counts) < 200_000
    assert "Aggregate" not in get_executed_plan(joined.filter("id < 9"))


@pytest.mark.parametrize(
    ("identifier", "distinct", "thinned"),
    [("id div 2", 100_000, False), ("id % 2", 2, True)],
)
def test_lookup_joins_deduplicates_rows_and_preaggregates_large_groups(
    spark, many_tasks, identifier, distinct, thinned
):
    df = (
        spark.range(200_000)
        .selectExpr(f"{identifier} AS number")
        .selectExpr("*", "nullif(number % 2, 0) AS key")
    )
    lookups = {("key",): spark.range(3).selectExpr("id AS key", "-id AS found")}
    joined = lookup_joins(
        df, lookups, "left", key_source=df, distinct_within=["number"]
    )
    assert to_multiset(joined.groupBy("found").count()) == Counter(
        [(None, distinct // 2), (-1, distinct // 2)]
    )
    assert (
        "hashpartitioning(number" in get_executed_plan(joined.filter("number < 9"))
    ) == thinned


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_sparse_lookup_finds_every_match(spark, many_tasks, kind):
    df = create_dataframe(spark, [(3,), (3,), (None,), (5000,)], f"key {kind}")
    lookups = {("key",): spark.range(1000).selectExpr("id AS key", "-id AS found")}
    joined = lookup_joins(df, lookups, "left", key_source=df, sparse=True)
    assert to_multiset(joined) == Counter(
        [(3, -3), (3, -3), (None, None), (5000, None)]
    )


def test_split_by_keys_shuffles_only_the_batch(spark, many_tasks):
    target_df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    with split_by_keys(
        target_df, target_df.filter("key IS NULL OR key % 50 = 0"), ["key"]
    ) as (candidate_df, unmatched_df):
        assert to_multiset(candidate_df).keys() >= {
            (None,),
            *((key,) for key in range(50, 100_000, 50)),
        }
        assert to_multiset(candidate_df) + to_multiset(unmatched_df) == to_multiset(
            target_df
        )
        assert candidate_df.count() < 2100
        shuffles = [
            line
            for line in get_executed_plan(unmatched_df.union(candidate_df)).splitlines()
            if "hashpartitioning" in line
        ]
        assert all(
            "hashpartitioning(_word" in line or "_groupingexpression" in line
            for line in shuffles
        )


def test_cached_coalesces_small_data_to_one_partition_and_preserves_config(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "64")
    config_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    configure(config_key, "false")
    with cached(spark.range(1000).selectExpr("id % 500 AS key").distinct()) as df:
        assert values(df.groupBy(spark_partition_id()).count(), "count") == [500]
        assert spark.conf.get(config_key) == "false"


def test_upsert_updates_matched_inserts_new_and_preserves_unmatched_rows(spark):
    target_df = create_dataframe(
        spark,
        [
            (1, "known", "old", None),
            (2, "absent", "old", "first"),
            (3, None, "old", "first"),
        ],
        "id int, key string, latest string, fixed string",
    )
    source_df = create_dataframe(
        spark,
        [("known", None, "later"), ("new", "new", "later"), (None, "new", "later")],
        "key string, latest string, fixed string",
    )
    assert to_multiset(
        upsert(target_df, source_df, ["key"], keep=["fixed"])
    ) == Counter(
        [
            (1, "known", None, None),
            (2, "absent", "old", "first"),
            (3, None, "new", "first"),
            (None, "new", "new", "later"),
        ]
    )
    assert values(find_new_rows(target_df, source_df, ["key"]), "key") == ["new"]


def test_merge_scd2_adds_versions_only_on_change(spark):
    history = create_dataframe(
        spark,
        [],
        "key string, color string, version_no int, from_batch int, to_batch int",
    )
    batches = [
        [("a", "red"), (None, None)],
        [("a", None), (None, None)],
        [],
        [("a", "red")],
    ]
    for batch_no, batch in enumerate(batches):
        history = materialize(
            merge_scd2(
                history,
                create_dataframe(spark, batch, "key string, color string"),
                ["key"],
                batch_no,
            )
        )
    assert to_multiset(history) == Counter(
        [
            ("a", "red", 1, 0, 1),
            ("a", None, 2, 1, 3),
            ("a", "red", 3, 3, None),
            (None, None, 1, 0, None),
        ]
    )


def test_connected_components_of_a_chain_a_hub_and_pairs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    expected = [
        *((node, 0, 60) for node in range(60)),
        *((node, 100, 101) for node in range(100, 201)),
        (300, 300, 2),
        (301, 300, 2),
    ]
    components = connected_components(create_dataframe(spark, edges, "a int, b int"))
    assert to_multiset(components, "node", "component", "size") == Counter(expected)
