"""Roll back a bad batch from a star after later batches have been appended.

A star stores neither fact lineage nor the attribute values that a merge overwrote, so both are recomputed from
the raw deliveries. Only the summonses and dimension members that appear in the bad batch are considered.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, max_by, min_by, row_number, struct

from curbstar import schemas
from curbstar.operators.bloom import KeyBloomFilter
from curbstar.operators.merge import split_by_keys, find_new_rows, upsert
from curbstar.operators.ranking import deduplicate_by_key
from curbstar.plans.dimension_loads import overwrite_members
from curbstar.plans.loads import batch_load_id
from curbstar.plans.payment_loads import get_referenced_keys
from curbstar.schemas import SUMMONS
from curbstar.session import run_concurrently
from curbstar.sources.inputs import INITIAL_BATCH
from curbstar.star.dimensions import DIMENSIONS, Dimension
from curbstar.star.facts import FACTS, build_facts
from curbstar.star.staging import with_event_time
from curbstar.star.store import Star
from curbstar.storage.locations import Location
from curbstar.storage.scratch import materialize, temporary_folder
from curbstar.storage.tables import TableSpec


def roll_back_batch(star: Star, deliveries: DataFrame, batch_no: int) -> None:
    """Restore the star as if the batch had never been loaded, except that members keep their surrogate keys.

    ``deliveries`` holds all raw tickets with their ``batch_no`` (0 for the initial load). Batches that were never
    loaded or are already rolled back are ignored. Facts are removed first so that none is ever orphaned.
    The rollback is idempotent, so rerun it after an interruption.
    """
    applied_ids = star.facts.current().changes.ids()
    if batch_load_id(batch_no) not in applied_ids:
        raise ValueError(
            f"batch {batch_no} has not been loaded into {star.location.path}"
        )

    def is_retained(number: int) -> bool:
        return (
            number != batch_no
            and batch_load_id(number) in applied_ids
            and _rollback_id(number) not in applied_ids
        )

    deliveries = star.on_its_clock(deliveries)
    retained_batches = [
        number
        for (number,) in deliveries.select("batch_no").distinct().collect()
        if is_retained(number)
    ]
    retained_tickets = with_event_time(
        deliveries.filter(col("batch_no").isin(INITIAL_BATCH, *retained_batches))
    )
    bad_batch = deliveries.filter(col("batch_no") == batch_no).drop("batch_no")
    with temporary_folder(star.spark) as scratch:
        if _rollback_id(batch_no) not in applied_ids:
            _remove_facts(star, bad_batch, _rollback_id(batch_no), scratch)
        star.refresh_names([star.facts])
        run_concurrently(
            star.spark,
            lambda dimension: _roll_back_dimension(
                star, dimension, with_event_time(bad_batch), retained_tickets, scratch
            ),
            DIMENSIONS,
        )
    star.refresh_names()


def _rollback_id(batch_no: int) -> str:
    return f"withdraw-{batch_no}"


def _remove_facts(
    star: Star, bad_batch: DataFrame, change_id: str, scratch: Location
) -> None:
    """Remove one matching stored fact per fact in the batch. Matching ignores fines, which may have been repriced."""
    empty_fines = TableSpec("fines", schemas.FINES).no_rows(star.spark)
    bad_facts = materialize(
        build_facts(bad_batch, empty_fines, star.members(), sparse=True), scratch
    )
    months = bad_facts.select(*FACTS.partition_by).distinct().collect()
    match_key = struct(
        *(name for name in FACTS.schema.names if name != "fine_amount")
    ).alias("content")
    with split_by_keys(star.facts.read_partitions(months), bad_facts, [SUMMONS]) as (
        matched,
        unmatched,
    ):
        with_counts = matched.select(match_key, "fine_amount").join(
            bad_facts.groupBy(match_key).count(), "content", "left"
        )
        numbered = with_counts.withColumn(
            "copy",
            row_number().over(Window.partitionBy("content").orderBy("fine_amount")),
        )
        retained = numbered.filter("copy > coalesce(count, 0)").select(
            "content.*", "fine_amount"
        )
        star.facts.replace_partitions(
            unmatched.unionByName(FACTS.rebalanced(retained)),
            months,
            change_id,
            rebalance=False,
        )


def _roll_back_dimension(
    star: Star,
    dimension: Dimension,
    bad_batch: DataFrame,
    retained_tickets: DataFrame,
    scratch: Location,
) -> None:
    """Recompute the dimension members that appear in the bad batch by replaying the retained deliveries."""
    table = star.dimensions[dimension]
    key = list(dimension.natural_key)
    replayed = materialize(
        _replay_merges(
            dimension, KeyBloomFilter(bad_batch, key).passing(retained_tickets)
        ),
        scratch,
    )
    with split_by_keys(table.read(), bad_batch, key) as (matched, unmatched):
        delete_candidates = materialize(find_new_rows(replayed, matched, key), scratch)
        referenced_keys = (
            KeyBloomFilter(delete_candidates, [dimension.surrogate_key])
            .passing(get_referenced_keys(star, dimension))
            .distinct()
        )
        to_delete = delete_candidates.join(
            referenced_keys, dimension.surrogate_key, "left_anti"
        )
        # A replayed member that is missing from the table has been archived, so do not reinsert it.
        restored = upsert(find_new_rows(to_delete, matched, key), replayed, key).filter(
            isnotnull(dimension.surrogate_key)
        )
        overwrite_members(table, dimension, unmatched.unionByName(restored))


def _replay_merges(dimension: Dimension, deliveries: DataFrame) -> DataFrame:
    """Replay the merges in order: fixed attributes come from a member's first delivery, the rest from its latest."""
    if dimension.append_only:
        return dimension.members(deliveries)
    batch_members = deduplicate_by_key(
        deliveries,
        [*dimension.natural_key, "batch_no"],
        dimension.precedence,
        dimension.attributes,
    )
    agg_funcs = {
        name: min_by if name in dimension.fixed else max_by
        for name in dimension.attributes
    }
    grouped = batch_members.groupBy(*dimension.natural_key)
    return grouped.agg(
        *(
            agg_func(name, "batch_no").alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )
