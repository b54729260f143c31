"""Streaming job definitions. Each takes input streams and a location for its output and checkpoint."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import groupby
from math import ceil
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    pmod,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DateType

from curbstar.functions.measures import ticket_rollup_aggregates
from curbstar.functions.times import to_calendar_date
from curbstar.operators.copies import FINGERPRINT_COLUMNS, with_fingerprint
from curbstar.operators.ranking import top_row_by
from curbstar.plans.fact_writes import FactPolicy, append_all
from curbstar.plans.loads import BatchLoad, batch_load_id
from curbstar.schemas import (
    BIGINT,
    SUMMONS,
    TEXT,
    TICKET_COLUMNS,
    TOTAL,
    TIMESTAMP_NTZ,
    schema_of,
)
from curbstar.session import shuffle_partitions
from curbstar.star.dimensions import VEHICLE
from curbstar.star.staging import all_not_null, with_fine_amount, with_event_time
from curbstar.star.store import Star
from curbstar.storage.locations import Location
from curbstar.storage.tables import Table, TableSpec
from curbstar.streaming.runner import (
    ARRIVAL,
    StreamJob,
    append_to_folder,
    aggregate_into_table,
    land_micro_batches,
)
from curbstar.streaming.sightings import deduplicate_stream

DAILY_FINES = TableSpec(
    "daily_fines",
    schema_of(
        ticket_date=DateType(), issuing_agency=TEXT, tickets=BIGINT, total_fines=TOTAL
    ),
)
VEHICLE_STATE = TableSpec(
    "vehicle_state",
    schema_of(
        VEHICLE.member_schema,
        first_time=TIMESTAMP_NTZ,
        last_time=TIMESTAMP_NTZ,
        last_summons=BIGINT,
    ),
)
PAYMENT_SALTS = 4

_TASKS_PER_MONTH_FILE = 8


def _deduplicate_ticket_stream(
    tickets: DataFrame, fines: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate tickets with a valid event time and add fines. State holds only summons numbers and fingerprints."""
    hashed_df = with_fingerprint(with_event_time(tickets), TICKET_COLUMNS).selectExpr(
        *columns, *FINGERPRINT_COLUMNS
    )
    return with_fine_amount(
        deduplicate_stream(hashed_df, [SUMMONS, *FINGERPRINT_COLUMNS]).drop(
            *FINGERPRINT_COLUMNS
        ),
        fines,
    )


def stage_continuously(
    tickets: DataFrame,
    fines: DataFrame,
    base_dir: Location,
    files_per_month: int | None = None,
) -> StreamJob:
    """Append staged tickets partitioned by year and month, deduplicating across all micro-batches.

    Each micro-batch uses at most ``files_per_month`` tasks per month, by default an eighth of the shuffle partitions.
    """
    partition_cols = ("year", "month")
    num_files = files_per_month or ceil(
        shuffle_partitions(base_dir.spark) / _TASKS_PER_MONTH_FILE
    )
    staged_df = _deduplicate_ticket_stream(
        tickets, fines, [*TICKET_COLUMNS, "event_time", *partition_cols]
    )
    return append_to_folder(
        staged_df.repartition(
            *partition_cols, pmod(xxhash64(*TICKET_COLUMNS), lit(num_files))
        ),
        base_dir,
        partition_cols,
    )


def track_daily_fines(
    tickets: DataFrame, fines: DataFrame, base_dir: Location
) -> StreamJob:
    """Maintain daily ticket counts and fine totals per agency. Late tickets count toward their event date."""
    deduped_df = _deduplicate_ticket_stream(
        tickets, fines, [SUMMONS, "event_time", "issuing_agency", "violation_code"]
    )
    updates_df = deduped_df.select(
        to_calendar_date("event_time").alias("ticket_date"),
        "issuing_agency",
        lit(1).cast(BIGINT).alias("tickets"),
        col("fine_amount").alias("total_fines"),
    )
    keys = ["ticket_date", "issuing_agency"]
    return aggregate_into_table(
        updates_df,
        Table(base_dir, DAILY_FINES),
        keys,
        lambda df: df.groupBy(keys).agg(*ticket_rollup_aggregates()),
    )


def track_vehicles(tickets: DataFrame, base_dir: Location) -> StreamJob:
    """Upsert each vehicle's attributes from its latest ticket. A late ticket never overwrites newer attributes.

    The table also stores that ticket's summons number as a tiebreaker for later arrivals with the same event time.
    """
    columns = [
        *VEHICLE.columns,
        "event_time AS first_time",
        "event_time AS last_time",
        f"{SUMMONS} AS last_summons",
    ]
    updates_df = (
        with_event_time(tickets)
        .filter(all_not_null(VEHICLE.natural_key))
        .selectExpr(*columns)
    )

    def get_latest_state(df: DataFrame) -> DataFrame:
        vehicles = df.groupBy(*VEHICLE.natural_key).agg(
            top_row_by([], ["last_time", "last_summons", *VEHICLE.attributes]).alias(
                "ticket"
            ),
            F.min("first_time").alias("first_time"),
        )
        return vehicles.select("*", "ticket.*").drop("ticket")

    job = aggregate_into_table(
        updates_df,
        Table(base_dir, VEHICLE_STATE),
        VEHICLE.natural_key,
        get_latest_state,
    )
    return replace(job, result=lambda: job.result().drop("last_summons"))


def match_payments(
    tickets: DataFrame,
    payments: DataFrame,
    base_dir: Location,
    within_days: int = 30,
    num_salts: int = PAYMENT_SALTS,
) -> StreamJob:
    """Join the streams and append each payment made within ``within_days`` of its ticket, in either arrival order.

    The join key includes a time bucket covering that window. Each ticket is replicated to its own bucket and the next,
    which reduces skew from heavily reused summons numbers and limits comparisons to nearby payments. Within a bucket,
    payments are salted ``num_salts`` ways and tickets replicated to every salt. Do not change either value on resume.
    """
    period_days = within_days + 1
    issue_period = floor(unix_date(to_calendar_date("event_time")) / period_days)
    unique_tickets = deduplicate_stream(
        with_event_time(tickets).select(SUMMONS, "event_time"), [SUMMONS, "event_time"]
    )
    keyed_tickets = unique_tickets.withColumn(
        "period", explode(array(issue_period, issue_period + 1))
    )
    valid_payments = payments.filter(all_not_null([SUMMONS])).select(
        "payment_id", SUMMONS, "paid_at", "amount"
    )
    unique_payments = deduplicate_stream(valid_payments, ["payment_id"])
    keyed_payments = unique_payments.withColumn(
        "period", floor(unix_date(to_calendar_date("paid_at")) / period_days)
    )

    keyed_tickets = keyed_tickets.withColumn(
        "salt", explode(lit(list(range(num_salts))))
    )
    keyed_payments = keyed_payments.withColumn(
        "salt", pmod(F.hash("payment_id"), lit(num_salts))
    )
    deadline = col("event_time") + make_dt_interval(lit(within_days))
    is_within_window = col("paid_at").between(col("event_time"), deadline)
    matched_df = keyed_tickets.join(keyed_payments, [SUMMONS, "period", "salt"]).filter(
        is_within_window
    )
    return append_to_folder(
        matched_df.select("payment_id", SUMMONS, "event_time", "paid_at", "amount"),
        base_dir,
    )


def load_continuously(
    batches: DataFrame, fines: DataFrame, star: Star, policy: FactPolicy = append_all
) -> StreamJob:
    """Load each incoming source batch into the star schema exactly once, in ascending ``batch_no`` order.

    If a batch's files span several micro-batches, each late part is loaded separately, excluding rows already in
    earlier parts. Rows with a null ``batch_no`` form a separate load in each micro-batch.

    Landed rows are tagged with the current build, so a rebuilt star schema loads only rows that arrive afterwards.
    """
    build_dir = star.build.folder
    landing_job = land_micro_batches(
        batches.withColumn("build", lit(build_dir.name)),
        star.location / "arrivals",
        ("build", "batch_no"),
    )
    progress_dir = build_dir / "applied_arrivals"

    def load_pending_batches() -> None:
        if star.build.folder.name != build_dir.name:
            raise RuntimeError(
                f"the star at {star.location.path} has been rebuilt; start the stream anew"
            )
        landed_df = (
            landing_job.result().filter(col("build") == build_dir.name).drop("build")
        )
        last_applied_id = max(map(int, progress_dir.list_names()), default=-1)
        for micro_batch_id, parts in groupby(
            _parts_after(last_applied_id, landed_df), attrgetter("arrival")
        ):
            for part in parts:
                BatchLoad(
                    star, part.tickets(landed_df), fines, part.load_id, policy
                ).run()
            (progress_dir / str(micro_batch_id)).write_text()
        star.refresh_names()
        for table in star.dimensions.values():
            table.discard_own_versions()

    return replace(
        landing_job, after_commit=load_pending_batches, result=star.fact_listing
    )


class _DeliveryPart(NamedTuple):
    """The part of a source batch that landed in a single micro-batch."""

    batch_no: int | None
    arrival: int
    straggling: bool

    @property
    def load_id(self) -> str:
        if self.batch_no is None:
            return f"arrival-{self.arrival}"
        return batch_load_id(self.batch_no) + (
            f"-{self.arrival}" if self.straggling else ""
        )

    def tickets(self, landed_df: DataFrame) -> DataFrame:
        batch_df = landed_df.filter(col("batch_no").eqNullSafe(self.batch_no)).drop(
            "batch_no"
        )
        part_df = batch_df.filter(col(ARRIVAL) == self.arrival).drop(ARRIVAL)
        if not self.straggling:
            return part_df
        return part_df.distinct().subtract(
            batch_df.filter(col(ARRIVAL) < self.arrival).drop(ARRIVAL).distinct()
        )


def _parts_after(last_applied_id: int, landed_df: DataFrame) -> Iterator[_DeliveryPart]:
    """Yield the parts landed after micro-batch ``last_applied_id``, in order. Both filters use partition pruning."""
    pending_df = landed_df.filter(col(ARRIVAL) > last_applied_id)
    for micro_batch_id, batch_no in (
        pending_df.select(ARRIVAL, "batch_no")
        .distinct()
        .sort(ARRIVAL, "batch_no")
        .collect()
    ):
        earlier_parts_df = landed_df.filter(
            (col("batch_no") == batch_no) & (col(ARRIVAL) < micro_batch_id)
        )
        yield _DeliveryPart(
            batch_no, micro_batch_id, straggling=not earlier_parts_df.isEmpty()
        )
