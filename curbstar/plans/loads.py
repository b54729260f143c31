"""Initial and incremental loads: build a star from the first delivery, then apply later deliveries to it."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from curbstar.plans.dimension_loads import write_dimension_draft, merge_dimension
from curbstar.plans.fact_writes import BatchFacts, FactPolicy, append_all
from curbstar.session import run_concurrently
from curbstar.star.facts import build_facts
from curbstar.star.staging import apply_am_pm, with_event_time
from curbstar.star.store import Build, Star

log = logging.getLogger(__name__)


def build_star(
    star: Star, tickets: DataFrame, fines: DataFrame, use_am_pm: bool = False
) -> None:
    """Build the four dimensions and the fact table from one delivery, replacing any existing data.

    A single marker publishes all five tables atomically, so an interrupted job never leaves a partial update.
    With ``use_am_pm``, this and all later loads apply the A/P (AM/PM) suffix when parsing times.
    """
    with star.rebuilding(true_clock=use_am_pm) as build:
        populate_build(build, apply_am_pm(tickets, use_am_pm), fines)


def populate_build(build: Build, tickets: DataFrame, fines: DataFrame) -> None:
    """Write the four dimensions and the fact table to an empty build."""
    timestamped_df = with_event_time(tickets)
    tables = build.dimensions
    run_concurrently(
        timestamped_df.sparkSession,
        lambda dimension: write_dimension_draft(
            tables[dimension], dimension, timestamped_df
        ).publish(),
        tables,
    )
    build.facts.replace(build_facts(tickets, fines, build.members()))
    log.info("built the star at %s", build.folder.path)


def batch_load_id(batch_no: int) -> str:
    """Return the load id for a batch number."""
    return f"batch-{batch_no}"


def resume_if_applied(star: Star, load_id: str) -> bool:
    """Return whether the load is already committed and, if so, finish its post-commit steps.

    Facts are written last, so the fact table determines whether the load was committed.
    """
    is_applied = star.facts.has_change(load_id)
    if is_applied:
        log.info("load %s has been applied before", load_id)
        star.facts.current().changes.finish_moves()
        star.refresh_names()
    return is_applied


@dataclass(frozen=True)
class BatchLoad:
    """An incremental load of one delivery into a stored star, applied exactly once per ``load_id``.

    Dimensions are merged before facts are written to preserve referential integrity. Merges are
    idempotent and the fact table records its load ids. To recover from a failure at any point,
    rerun the same load.
    """

    star: Star
    tickets: DataFrame
    fines: DataFrame
    load_id: str
    policy: FactPolicy = append_all

    def run(self) -> None:
        """Run the load, or resume it if it was interrupted."""
        if resume_if_applied(self.star, self.load_id):
            return
        self.merge_dimensions()
        self.write_facts()
        self.star.refresh_names([self.star.facts])

    def merge_dimensions(self) -> None:
        """Merge the four dimensions and refresh their catalog entries so SQL sees members before their facts."""
        timestamped_df = with_event_time(self.star.on_its_clock(self.tickets))
        tables = self.star.dimensions
        added_keys = run_concurrently(
            self.star.spark,
            lambda dimension: merge_dimension(
                tables[dimension], dimension, timestamped_df
            ),
            tables,
        )
        self.star.refresh_names(tables.values())
        for dimension, keys in added_keys.items():
            log.info(
                "load %s added %d members to %s",
                self.load_id,
                len(keys),
                dimension.table.name,
            )

    def write_facts(self) -> None:
        """Resolve the tickets against the stored dimensions and write the facts using the configured policy."""
        resolve = partial(
            build_facts, fines=self.fines, members=self.star.members(), sparse=True
        )
        self.policy(
            self.star.facts,
            BatchFacts(self.star.on_its_clock(self.tickets), resolve),
            self.load_id,
        )
