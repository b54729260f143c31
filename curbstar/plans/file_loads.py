"""Scheduler entry points that run loads given the locations of the input files and the star.

Malformed CSV records are quarantined in the ``csv_rejects`` table alongside the star's tables.
"""

from curbstar.plans.fact_writes import FactPolicy, append_all
from curbstar.plans.loads import BatchLoad, populate_build, resume_if_applied
from curbstar.sources.deliveries import Delivery
from curbstar.sources.ticket_csv import CSV_REJECTS
from curbstar.star.staging import apply_am_pm
from curbstar.star.store import Star
from curbstar.storage.tables import Table


def get_csv_quarantine(star: Star) -> Table:
    """Return the table of malformed records from all CSV deliveries since the star was built."""
    return star.side_table(CSV_REJECTS)


def load_initial(star: Star, delivery: Delivery, use_am_pm: bool = False) -> None:
    """Build the star from the delivery's files, atomically replacing any existing data.

    With ``use_am_pm``, this and all later loads apply the A/P (AM/PM) suffix when parsing times.
    """
    with delivery.opened(star.spark) as (tickets, fines, malformed_df), star.rebuilding(
        true_clock=use_am_pm
    ) as build:
        populate_build(build, apply_am_pm(tickets, use_am_pm), fines)
        if malformed_df is not None:
            Table(build.folder, CSV_REJECTS).replace(malformed_df)


def load_incremental(
    star: Star, delivery: Delivery, load_id: str, policy: FactPolicy = append_all
) -> None:
    """Load the delivery's files into the stored star, exactly once per ``load_id``.

    The input files of a committed load are not read again, so they need not exist on a retry.
    """
    if resume_if_applied(star, load_id):
        return
    with delivery.opened(star.spark) as (tickets, fines, malformed_df):
        if malformed_df is not None:
            get_csv_quarantine(star).append(malformed_df, load_id)
        BatchLoad(star, tickets, fines, load_id, policy).run()
