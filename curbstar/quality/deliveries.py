"""Audits of each delivery's contents and load outcome. All functions take raw tickets with a ``batch_no``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    when,
)

from curbstar.functions.measures import or_zero, total
from curbstar.functions.times import calendar_attributes, is_valid_date
from curbstar.operators.copies import FINGERPRINT_COLUMNS, with_fingerprint
from curbstar.operators.joins import distinct_lookup
from curbstar.operators.ranking import deduplicate_by_key
from curbstar.operators.stack import union_by_name
from curbstar.schemas import INT, SUMMONS, TEXT, TICKET_COLUMNS, TICKETS, schema_of
from curbstar.sources.inputs import INITIAL_BATCH
from curbstar.star.dimensions import (
    DIMENSIONS,
    KEY_COLUMNS,
    LATEST_TICKET,
    TICKET_DIMENSIONS,
    Dimension,
)
from curbstar.star.staging import (
    all_not_null,
    fact_rows,
    with_fine_amount,
    ticket_time,
    with_event_time,
    deduplicate_tickets,
)
from curbstar.storage.scratch import materialize
from curbstar.storage.tables import TableSpec

LOAD_REJECTS = TableSpec(
    "load_rejects",
    schema_of(TICKETS, reason=TEXT, batch_no=INT),
    partition_by=("batch_no",),
)


def _reject_reason() -> Column:
    reason = when(
        ticket_time().isNull(),
        when(is_valid_date(col("issue_date")), "bad_time").otherwise("bad_date"),
    )
    for dimension in TICKET_DIMENSIONS:
        reason = reason.when(
            ~all_not_null(dimension.natural_key), f"null_{dimension.name}_key"
        )
    return reason


def get_rejected_rows(deliveries: DataFrame) -> DataFrame:
    """Return the distinct rows that cannot be loaded as facts, with all columns and the first matching ``reason``."""
    return (
        deliveries.withColumn("reason", _reject_reason())
        .filter("reason IS NOT NULL")
        .distinct()
    )


def audit_deliveries(
    deliveries: DataFrame, fines: DataFrame, per: Sequence[str] = ("batch_no",)
) -> DataFrame:
    """Count rows by outcome: duplicate, invalid timestamp, null key or loaded. ``per`` identifies a delivery."""
    outcome = (
        when(ticket_time().isNull(), "bad_time")
        .when(all_not_null(KEY_COLUMNS), "fact")
        .otherwise("null_key")
    )
    distinct_rows = (
        with_fingerprint(deliveries, TICKET_COLUMNS)
        .groupBy(
            *per,
            SUMMONS,
            *FINGERPRINT_COLUMNS,
            "violation_code",
            outcome.alias("outcome"),
        )
        .agg(count("*").alias("copies"))
    )
    is_fact = col("outcome") == "fact"
    fine = col("fine_amount")
    return (
        with_fine_amount(distinct_rows, fines)
        .groupBy(*per)
        .agg(
            or_zero(F.sum("copies")).alias("rows_read"),
            or_zero(F.sum(col("copies") - 1)).alias("repeated_rows"),
            count_if(col("outcome") == "bad_time").alias("bad_time_rows"),
            count_if(col("outcome") == "null_key").alias("null_key_rows"),
            count_if(is_fact).alias("fact_rows"),
            count_if(is_fact & fine.isNull()).alias("unpriced_facts"),
            count_if(is_fact & (fine == 0)).alias("zero_fine_facts"),
            total(when(is_fact, fine)).alias("total_fines"),
        )
    )


def find_duplicate_summonses(deliveries: DataFrame) -> DataFrame:
    """Each summons number that arrives more than once, and the columns on which its rows disagree.

    Fingerprints settle the many plain copies; only numbers with several versions are compared column by
    column.
    """
    hash_high, hash_low = FINGERPRINT_COLUMNS
    duplicates = materialize(
        with_fingerprint(deliveries, TICKET_COLUMNS)
        .groupBy(SUMMONS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("batch_no").alias("deliveries"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
            (
                (F.min(hash_high) != F.max(hash_high))
                | (F.min(hash_low) != F.max(hash_low))
            ).alias("disputed"),
        )
        .filter("row_count > 1")
    )
    conflicting_keys = materialize(duplicates.filter("disputed").select(SUMMONS))
    changed_columns_sql = ", ".join(
        f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in TICKET_COLUMNS
    )
    changes = (
        distinct_lookup(
            deliveries.drop("batch_no"), conflicting_keys, [SUMMONS], "left_semi"
        )
        .groupBy(SUMMONS)
        .agg(
            count("*").alias("versions"),
            expr(f"concat_ws(',', {changed_columns_sql}) AS changed_columns"),
        )
    )
    report = duplicates.join(changes, SUMMONS, "left").fillna(
        {"versions": 1, "changed_columns": ""}
    )
    return report.select(
        SUMMONS,
        "row_count",
        "versions",
        "deliveries",
        "first_batch",
        "last_batch",
        "changed_columns",
    )


def check_price_coverage(deliveries: DataFrame, fines: DataFrame) -> DataFrame:
    """Classify each violation code in use or on the price list as ``priced``, ``zero``, ``unlisted`` or ``unused``."""
    is_initial = col("batch_no") == INITIAL_BATCH
    usage = (
        deduplicate_tickets(with_event_time(deliveries), per=["batch_no"])
        .groupBy("violation_code")
        .agg(
            count_if(is_initial).alias("initial_rows"),
            count_if(~is_initial).alias("batch_rows"),
        )
    )
    status = (
        when(isnull("fine_amount"), "unlisted")
        .when(isnull("initial_rows"), "unused")
        .when(col("fine_amount") == 0, "zero")
        .otherwise("priced")
    )
    return usage.join(
        fines.withColumnRenamed("code", "violation_code"), "violation_code", "full"
    ).select(
        "violation_code",
        "fine_amount",
        or_zero("initial_rows").alias("initial_rows"),
        or_zero("batch_rows").alias("batch_rows"),
        status.alias("status"),
    )


def count_key_matches(deliveries: DataFrame) -> DataFrame:
    """Preview the merges: count each dimension's keys that are matched, new or absent in each incremental batch."""
    tickets = with_event_time(deliveries)

    def flag_new_keys(dimension: Dimension) -> DataFrame:
        # The collected set has at most one entry per delivery, regardless of how many tickets share the key.
        batches_per_key = tickets.groupBy(*dimension.natural_key).agg(
            collect_set("batch_no").alias("batches")
        )
        ranked = batches_per_key.select(
            posexplode(sort_array("batches")).alias("earlier", "batch_no")
        )
        return ranked.selectExpr(
            "batch_no",
            f"'{dimension.name}' AS dimension",
            "1 AS offered",
            "int(earlier = 0) AS new",
        )

    dimension_col = explode(lit([dimension.name for dimension in DIMENSIONS])).alias(
        "dimension"
    )
    batch_numbers = deliveries.select("batch_no").distinct()
    zero_counts = batch_numbers.select("batch_no", dimension_col).selectExpr(
        "*", "0 AS offered", "0 AS new"
    )
    counts = (
        union_by_name([zero_counts, *map(flag_new_keys, DIMENSIONS)])
        .groupBy("batch_no", "dimension")
        .agg(F.sum("offered").alias("offered"), F.sum("new").alias("new_keys"))
        .withColumn(
            "total_keys",
            F.sum("new_keys").over(Window.partitionBy("dimension").orderBy("batch_no")),
        )
    )
    return counts.filter(col("batch_no") != INITIAL_BATCH).select(
        "batch_no",
        "dimension",
        (col("offered") - col("new_keys")).alias("matched_keys"),
        "new_keys",
        (col("total_keys") - col("offered")).alias("absent_keys"),
        "total_keys",
    )


def get_latest_tickets(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's high-water mark: its latest ticket, with the calendar attributes of its event time."""
    latest = deduplicate_by_key(
        with_event_time(deliveries),
        ["batch_no"],
        LATEST_TICKET,
        [SUMMONS, "event_time"],
    )
    return latest.withColumns(calendar_attributes("event_time"))


def count_late_tickets(deliveries: DataFrame) -> DataFrame:
    """Count each incremental batch's facts by month as redelivered, late-arriving (month already loaded) or new."""
    month_cols = ["year", "month"]
    # Pre-aggregate to one row per summons, delivery and month to bound the window partition size.
    summons_counts = (
        fact_rows(deliveries, per=["batch_no"])
        .groupBy(SUMMONS, "batch_no", *month_cols)
        .count()
    )
    is_redelivered = col("batch_no") > F.min("batch_no").over(
        Window.partitionBy(SUMMONS)
    )
    monthly_counts = (
        summons_counts.withColumn(
            "known", when(is_redelivered, col("count")).otherwise(0)
        )
        .groupBy("batch_no", *month_cols)
        .agg(F.sum("count").alias("fact_rows"), F.sum("known").alias("known_rows"))
    )
    is_month_loaded = col("batch_no") > F.min("batch_no").over(
        Window.partitionBy(*month_cols)
    )
    first_seen_count = col("fact_rows") - col("known_rows")
    return monthly_counts.select(
        "*",
        when(is_month_loaded, first_seen_count).otherwise(0).alias("late_rows"),
        when(is_month_loaded, 0).otherwise(first_seen_count).alias("fresh_rows"),
    ).filter(col("batch_no") != INITIAL_BATCH)
