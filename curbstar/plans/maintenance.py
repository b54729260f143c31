"""Fact table maintenance. Each month partition is swapped atomically, so failures never lose or duplicate rows."""

from math import ceil, inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, equal_null, isnull

from curbstar.functions.measures import total
from curbstar.operators.joins import can_broadcast, lookup_join
from curbstar.star.dimensions import VIOLATION
from curbstar.star.facts import FACT_IDENTITY, FACTS
from curbstar.star.staging import with_fine_amount
from curbstar.star.store import Star
from curbstar.storage.scratch import materialize

MAX_FILES = 10
TARGET_FILE_BYTES = 256 << 20
MIN_ROWS_PER_FILE = 100_000

_PARTITION_COLUMNS = list(FACTS.partition_by)


def get_partition_stats(facts: DataFrame) -> DataFrame:
    """Return the row count, total fines, file count and size in bytes of each stored month partition."""
    file_stats_df = facts.groupBy(
        *_PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size"
    ).agg(count("*").alias("rows"), F.sum("fine_amount").alias("fines"))
    return file_stats_df.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum("rows").alias("fact_rows"),
        total("fines").alias("total_fines"),
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact(
    star: Star,
    max_files: int | None = None,
    min_rows_per_file: int = MIN_ROWS_PER_FILE,
    target_bytes: int | None = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact month partitions that have too many files and return statistics for all partitions.

    The target is one file per ``target_bytes``, capped at one per ``min_rows_per_file`` rows (rounded up)
    and at ``max_files``. Partitions whose files average at least half the target size are skipped unless
    they exceed ``max_files``. Each new file is written by its own task, directly from the old files.
    """
    if any(
        limit is not None and limit < 1
        for limit in (max_files, min_rows_per_file, target_bytes)
    ):
        raise ValueError(
            "max_files, min_rows_per_file and target_bytes must be at least 1"
        )
    star.facts.current().changes.finish_moves()
    facts_df = star.facts.read()
    stats_before_df = materialize(get_partition_stats(facts_df))
    target_file_counts = {}
    for partition in stats_before_df.collect():
        files_by_size = ceil(partition.bytes / target_bytes) if target_bytes else inf
        target_files = min(
            files_by_size,
            ceil(partition.fact_rows / min_rows_per_file),
            max_files or inf,
        )
        is_well_sized = target_bytes and partition.files <= min(
            2 * partition.bytes / target_bytes, max_files or inf
        )
        if target_files < partition.files and not is_well_sized:
            target_file_counts[partition.year, partition.month] = target_files
    if target_file_counts:
        star.facts.rewrite_partitions(
            {
                partition: _repartition_month(facts_df, *partition, num_files)
                for partition, num_files in target_file_counts.items()
            }
        )
    star.refresh_names([star.facts])
    stats_after_df = get_partition_stats(star.facts.read()).withColumnRenamed(
        "files", "files_after"
    )
    return stats_after_df.join(
        stats_before_df.select(*_PARTITION_COLUMNS, col("files").alias("files_before")),
        _PARTITION_COLUMNS,
    ).select(
        *_PARTITION_COLUMNS, "fact_rows", "total_fines", "files_before", "files_after"
    )


def _repartition_month(
    facts: DataFrame, year: int, month: int, num_files: int
) -> DataFrame:
    """Return a month's rows with one partition per output file, shuffling only if the input has too few partitions."""
    month_df = facts.filter((col("year") == year) & (col("month") == month))
    return (
        month_df.coalesce(num_files)
        if num_files == 1 or month_df.rdd.getNumPartitions() >= num_files
        else month_df.repartition(num_files)
    )


def reprice(star: Star, fines: DataFrame) -> DataFrame:
    """Update the stored fines from a newer price list and return a per-month summary of the changes.

    Codes missing from the list keep their existing fine. Partitions with no changed fines are not rewritten.
    """
    prices_df = materialize(
        with_fine_amount(star.dimensions[VIOLATION].read(), fines).select(
            VIOLATION.surrogate_key, col("fine_amount").alias("listed_fine")
        )
    )

    def with_new_fine(facts: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            facts, prices_df, [VIOLATION.surrogate_key], "left", spread_by=FACT_IDENTITY
        )
        return joined_df.withColumn("new_fine", coalesce("listed_fine", "fine_amount"))

    is_changed = ~equal_null("new_fine", "fine_amount")
    change_stats_df = materialize(
        with_new_fine(star.facts.read())
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count_if(is_changed).alias("changed_rows"),
            count_if(is_changed & isnull("fine_amount")).alias("newly_priced_rows"),
            total("fine_amount").alias("old_total"),
        )
    )
    changed_months = (
        change_stats_df.filter("changed_rows > 0").select(*_PARTITION_COLUMNS).collect()
    )
    if changed_months:
        updated_df = with_new_fine(
            star.facts.read_partitions(changed_months)
        ).withColumn("fine_amount", col("new_fine"))
        # A broadcast join keeps the facts partitioned by month, so they need no shuffle.
        star.facts.replace_partitions(
            updated_df, changed_months, rebalance=not can_broadcast(prices_df)
        )
    star.refresh_names([star.facts])
    facts_by_month = star.facts.read().groupBy(*_PARTITION_COLUMNS)
    totals_df = facts_by_month.agg(
        count("*").alias("fact_rows"), total("fine_amount").alias("new_total")
    )
    return totals_df.join(change_stats_df, _PARTITION_COLUMNS).select(
        *_PARTITION_COLUMNS,
        "fact_rows",
        "changed_rows",
        "newly_priced_rows",
        "old_total",
        "new_total",
    )
