"""Write policies for the fact table. Each policy applies a batch as a single change identified by its load id."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from curbstar.operators.bloom import KeyBloomFilter
from curbstar.operators.joins import (
    distinct_lookup,
    can_broadcast,
    lookup_join,
    prefilter_by_keys,
)
from curbstar.operators.merge import split_by_keys
from curbstar.schemas import SUMMONS
from curbstar.star.staging import filter_loadable
from curbstar.storage.locations import Location
from curbstar.storage.scratch import materialize, temporary_folder
from curbstar.storage.tables import Table


class BatchFacts(NamedTuple):
    """A batch's raw tickets and a function that converts any subset of them to fact rows."""

    tickets: DataFrame
    resolve: Callable[[DataFrame], DataFrame]

    @property
    def rows(self) -> DataFrame:
        """The fact rows for all tickets in the batch."""
        return self.resolve(self.tickets)

    @property
    def numbers(self) -> DataFrame:
        """The summons numbers of the batch's facts, including duplicates. Much cheaper to compute than ``rows``."""
        return filter_loadable(self.tickets).select(SUMMONS)


FactPolicy = Callable[[Table, BatchFacts, str], None]


def append_all(table: Table, facts: BatchFacts, load_id: str) -> None:
    """Append all facts without deduplicating tickets across deliveries."""
    table.append(facts.rows, load_id)


def append_new(table: Table, facts: BatchFacts, load_id: str) -> None:
    """Append only facts with a new summons number. Already loaded tickets are dropped before facts are built."""
    with temporary_folder(table.spark) as scratch:
        tickets_df = facts.tickets
        incoming_keys_df = materialize(tickets_df.select(SUMMONS).distinct(), scratch)
        existing_keys_df = _find_existing_facts(
            table, incoming_keys_df, [SUMMONS], scratch
        )
        if not can_broadcast(existing_keys_df):
            # A large file was redelivered. The Bloom filter drops most duplicates without a shuffle; the join drops the rest.
            new_key_filter = KeyBloomFilter(
                materialize(
                    incoming_keys_df.join(existing_keys_df, SUMMONS, "left_anti"),
                    scratch,
                ),
                [SUMMONS],
            )
            tickets_df, existing_keys_df = new_key_filter.passing(
                tickets_df
            ), materialize(new_key_filter.passing(existing_keys_df), scratch)
        table.append(
            facts.resolve(
                lookup_join(tickets_df, existing_keys_df, [SUMMONS], "left_anti")
            ),
            load_id,
        )


def upsert_by_summons(table: Table, facts: BatchFacts, load_id: str) -> None:
    """Upsert facts by summons number, replacing all matching rows in any month partition.

    Only partitions that contain a replaced row are rewritten.
    """
    spec = table.spec
    with temporary_folder(table.spark) as scratch:
        incoming_keys_df = materialize(facts.numbers.distinct(), scratch)
        outdated_df = _find_existing_facts(
            table, incoming_keys_df, [SUMMONS, *spec.partition_by], scratch
        )
        months = outdated_df.select(*spec.partition_by).distinct().collect()
        outdated_keys_df = outdated_df.select(SUMMONS).distinct()
        with split_by_keys(table.read_partitions(months), outdated_df, [SUMMONS]) as (
            candidates_df,
            unaffected_df,
        ):
            upserted_df = lookup_join(
                candidates_df, outdated_keys_df, [SUMMONS], "left_anti"
            ).unionByName(facts.rows)
            # Unaffected facts are still partitioned by month, so they need no shuffle.
            table.replace_partitions(
                unaffected_df.unionByName(spec.rebalanced(upserted_df)),
                months,
                load_id,
                rebalance=False,
            )


def replace_months(table: Table, facts: BatchFacts, load_id: str) -> None:
    """Overwrite only the month partitions for which the batch has facts."""
    table.replace_partitions(facts.rows, change_id=load_id)


def _find_existing_facts(
    table: Table, summons_numbers: DataFrame, columns: Sequence[str], scratch: Location
) -> DataFrame:
    """Return the distinct ``columns`` of stored facts that match a batch's distinct ``summons_numbers``.

    If there are too many to broadcast, the fact table is prefiltered by key to avoid shuffling all of it.
    """
    existing_df = table.read().select(*columns)
    if not can_broadcast(summons_numbers):
        existing_df = materialize(
            prefilter_by_keys(existing_df, summons_numbers, [SUMMONS]), scratch
        )
    return materialize(
        distinct_lookup(existing_df, summons_numbers, [SUMMONS], "left_semi"), scratch
    )
