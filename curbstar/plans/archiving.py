"""Archive past years: move their facts to an archive star and drop unreferenced members from the live dimensions."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbstar.functions.times import start_of_day
from curbstar.operators.joins import lookup_join
from curbstar.plans.dimension_loads import overwrite_members
from curbstar.plans.payment_loads import get_referenced_keys
from curbstar.session import run_concurrently
from curbstar.star.dimensions import DIMENSIONS, TIME, Dimension
from curbstar.star.facts import FACT_IDENTITY, FACTS
from curbstar.star.store import Star


def archive_before(live: Star, archive: Star, cutoff: datetime.date) -> None:
    """Archive facts dated before ``cutoff`` and copy their dimension members, preserving keys and attributes.

    Facts are added to the archive and then removed from the live star, using the same change id in both.
    If interrupted, rerun this before any other load to complete the move without losing or duplicating facts.
    """
    _open_archive(live, archive)
    for change_id in (
        archive.facts.current().changes.ids() - live.facts.current().changes.ids()
    ):
        if change_id.startswith("archive_"):
            _remove_archived(live, change_id)

    old_facts_df = _filter_by_cutoff(live, cutoff, before=True)
    if not old_facts_df.isEmpty():
        run_concurrently(
            live.spark,
            lambda dimension: _copy_members(live, archive, dimension, old_facts_df),
            DIMENSIONS,
        )
        change_id = f"archive_{cutoff}_{live.facts.current().changes.layout().number}"
        archive.facts.replace_partitions(old_facts_df, (), change_id, rebalance=False)
        archive.refresh_names()
        _remove_archived(live, change_id)
    archive.facts.current().changes.finish_moves()
    archive.refresh_names()
    live.refresh_names([live.facts])
    run_concurrently(
        live.spark, lambda dimension: _drop_unused_members(live, dimension), DIMENSIONS
    )
    live.refresh_names()


def _open_archive(live: Star, archive: Star) -> None:
    """Create an empty archive if none exists. Surrogate keys are build-specific, so it must match the live build."""
    source_uri = live.build.folder.uri
    if not archive.facts.exists():
        with archive.rebuilding(
            **live.properties() | {"archive_of": source_uri}
        ) as build:
            run_concurrently(
                live.spark,
                lambda table: table.replace(table.spec.no_rows(live.spark)),
                build.tables,
            )
    if archive.properties().get("archive_of") != source_uri:
        raise ValueError(
            f"{archive.location.path} holds a star that is not the archive of {source_uri}"
        )


def _months_before(live: Star, cutoff: datetime.date) -> list[tuple[int, ...]]:
    """Return the month partitions that start before the cutoff."""
    return [
        month for month in live.facts.partitions() if datetime.date(*month, 1) < cutoff
    ]


def _filter_by_cutoff(live: Star, cutoff: datetime.date, before: bool) -> DataFrame:
    """Return the facts in :func:`_months_before` dated before the cutoff if ``before``, otherwise on or after it."""
    months = _months_before(live, cutoff)
    cutoff_month = (cutoff.year, cutoff.month)
    full_months_df = live.facts.read_partitions(
        [month for month in months if before and month != cutoff_month]
    )
    if cutoff_month not in months:
        return full_months_df
    time_df = (
        live.dimensions[TIME]
        .read()
        .filter(f"year = {cutoff.year:d} AND month = {cutoff.month:d}")
    )
    pre_cutoff_keys_df = time_df.filter(
        col("event_time") < start_of_day(cutoff)
    ).select(TIME.surrogate_key)
    cutoff_month_df = live.facts.read_partitions([cutoff_month])
    join_type = "left_semi" if before else "left_anti"
    return full_months_df.unionByName(
        lookup_join(
            cutoff_month_df,
            pre_cutoff_keys_df,
            [TIME.surrogate_key],
            join_type,
            spread_by=FACT_IDENTITY,
        )
    )


def _remove_archived(live: Star, change_id: str) -> None:
    """Remove archived facts from the live star. ``change_id`` encodes the cutoff and the preceding change number."""
    _, cutoff_str, last_change_number = change_id.split("_")
    if int(last_change_number) != live.facts.current().changes.layout().number:
        raise RuntimeError(
            f"{FACTS.name} has changed since the unfinished move {change_id} copied its facts"
        )
    cutoff = datetime.date.fromisoformat(cutoff_str)
    live.facts.replace_partitions(
        _filter_by_cutoff(live, cutoff, before=False),
        _months_before(live, cutoff),
        change_id,
    )


def _filter_referenced_members(
    members: DataFrame, dimension: Dimension, facts: DataFrame
) -> DataFrame:
    return members.join(
        facts.select(dimension.surrogate_key).distinct(),
        dimension.surrogate_key,
        "left_semi",
    )


def _copy_members(
    live: Star, archive: Star, dimension: Dimension, facts: DataFrame
) -> None:
    table = archive.dimensions[dimension]
    referenced_df = _filter_referenced_members(
        live.dimensions[dimension].read(), dimension, facts
    )
    table.replace(
        table.read()
        .join(referenced_df, dimension.surrogate_key, "left_anti")
        .unionByName(referenced_df)
    )


def _drop_unused_members(live: Star, dimension: Dimension) -> None:
    table = live.dimensions[dimension]
    overwrite_members(
        table,
        dimension,
        _filter_referenced_members(
            table.read(), dimension, get_referenced_keys(live, dimension)
        ),
    )
