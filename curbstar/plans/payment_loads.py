"""Load the payment ledger into a second fact table that shares the ticket dimensions.

A payment that arrives before its ticket is loaded is held in a pending table and retried whenever payments
are posted. Posted payments are final: later deliveries never reassign them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from curbstar import schemas
from curbstar.operators.bloom import KeyBloomFilter
from curbstar.operators.joins import lookup_joins
from curbstar.operators.stack import union_by_name
from curbstar.schemas import BIGINT, INT, SUMMONS, schema_of
from curbstar.star.dimensions import KEY_COLUMNS, Dimension
from curbstar.star.facts import SURROGATE_KEYS, with_members
from curbstar.star.store import Star
from curbstar.storage.locations import Location
from curbstar.storage.scratch import materialize, temporary_folder
from curbstar.storage.tables import TableSpec

POSTED_PAYMENTS = TableSpec(
    "fact_payments",
    schema_of(
        schemas.PAYMENTS, posted_batch=INT, **dict.fromkeys(SURROGATE_KEYS, BIGINT)
    ),
)
PENDING_PAYMENTS = TableSpec("waiting_payments", schemas.PAYMENTS)

_PAYMENT_KEY = ["payment_id"]


def post_payments(star: Star, batch_no: int, ledger: DataFrame | None = None) -> None:
    """Post pending and ``ledger`` payments whose summons matches a stored fact, leaving the rest pending.

    ``batch_no`` is recorded as the delivery after which they were posted. Already posted payments are
    skipped, so it is safe to resend a ledger or retry an interrupted run.
    """
    posted_table = star.side_table(POSTED_PAYMENTS)
    pending_table = star.side_table(PENDING_PAYMENTS)
    unposted_df = candidates_df = (
        pending_table.read()
        if pending_table.exists()
        else PENDING_PAYMENTS.no_rows(star.spark)
    )
    if ledger is not None:
        candidates_df = candidates_df.unionByName(ledger.select(candidates_df.columns))
        unposted_df = candidates_df.dropDuplicates(_PAYMENT_KEY)
    if posted_table.exists():
        unposted_df = unposted_df.join(
            KeyBloomFilter(candidates_df, _PAYMENT_KEY).passing(posted_table.read()),
            _PAYMENT_KEY,
            "left_anti",
        )
    with temporary_folder(star.spark) as scratch:
        ticket_keys_df = _get_earliest_ticket_keys(
            star, candidates_df, scratch
        ).withColumn("posted_batch", lit(batch_no))
        joined_df = materialize(
            lookup_joins(
                unposted_df,
                {(SUMMONS,): ticket_keys_df},
                "left",
                key_source=candidates_df,
            ),
            scratch,
        )
        posted_table.append(joined_df.filter("posted_batch IS NOT NULL"))
        pending_table.replace(joined_df.filter("posted_batch IS NULL"))
    star.refresh_names([posted_table, pending_table])


def list_payments(star: Star) -> DataFrame:
    """Return all stored payments. Posted payments include their ticket's event time and natural keys."""
    posted_df = with_members(
        star.side_table(POSTED_PAYMENTS).read(), star.members(), identity=_PAYMENT_KEY
    )
    enriched_df = posted_df.select(
        *schemas.PAYMENTS.names, "posted_batch", "event_time", *KEY_COLUMNS
    )
    return enriched_df.unionByName(
        star.side_table(PENDING_PAYMENTS).read(), allowMissingColumns=True
    )


def get_referenced_keys(star: Star, dimension: Dimension) -> DataFrame:
    """Return the dimension's surrogate key from every stored ticket and posted payment."""
    tables = (
        table
        for table in (star.facts, star.side_table(POSTED_PAYMENTS))
        if table.exists()
    )
    return union_by_name(
        table.read().select(dimension.surrogate_key) for table in tables
    )


def _get_earliest_ticket_keys(
    star: Star, payments: DataFrame, scratch: Location
) -> DataFrame:
    """Return the surrogate keys of the earliest fact for each summons in ``payments``, breaking ties by natural key.

    Only summonses with conflicting surrogate keys need ranking, so only their facts are joined to the dimensions.
    """
    facts_df = star.facts.read().select(SUMMONS, *SURROGATE_KEYS)
    has_conflict = expr(
        " OR ".join(f"min({key}) < max({key})" for key in SURROGATE_KEYS)
    ).alias("differ")
    facts_by_summons = (
        KeyBloomFilter(payments, [SUMMONS]).passing(facts_df).groupBy(SUMMONS)
    )
    summons_keys_df = materialize(
        facts_by_summons.agg(
            has_conflict, *(F.min(key).alias(key) for key in SURROGATE_KEYS)
        ),
        scratch,
    )
    consistent_df = summons_keys_df.filter("NOT differ").drop("differ")
    conflicts_df = summons_keys_df.filter("differ").select(SUMMONS)
    if conflicts_df.isEmpty():
        return consistent_df
    candidates_df = materialize(
        KeyBloomFilter(conflicts_df, [SUMMONS]).passing(facts_df).distinct(), scratch
    )
    earliest_expr = F.min(struct("event_time", *KEY_COLUMNS, *SURROGATE_KEYS)).alias(
        "first"
    )
    earliest_df = (
        with_members(candidates_df, star.members(), sparse=True)
        .groupBy(SUMMONS)
        .agg(earliest_expr)
    )
    resolved_df = earliest_df.join(conflicts_df, SUMMONS, "left_semi").select(
        SUMMONS, *(f"first.{key}" for key in SURROGATE_KEYS)
    )
    return consistent_df.unionByName(materialize(resolved_df, scratch))
