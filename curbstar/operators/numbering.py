"""Compute consecutive row numbers and running totals across a table without moving it to a single partition.

All three operators split the sort order into consecutive slices, total each slice, and add the totals of the
preceding slices as an offset to each row's value within its slice. Only per-slice aggregates reach the driver.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    split,
    xxhash64,
)

from curbstar.session import shuffle_partitions
from curbstar.storage.scratch import materialize

_SLICES_PER_PARTITION = 8
_MAX_SLICE_BITS = 17
# monotonically_increasing_id() stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


class KeyAssignment(NamedTuple):
    """Result of key assignment: the keyed rows, the number of new keys, and the highest key in use."""

    rows: DataFrame
    added: int
    last_key: int


def fill_keys(
    df: DataFrame,
    natural_key: Sequence[str],
    key_col: str,
    last_key: int = 0,
    slice_by: Column | None = None,
) -> KeyAssignment:
    """Assign consecutive surrogate keys to rows whose ``key_col`` is null or absent.

    New keys start above both ``last_key`` and all existing keys. Rows must be unique by ``natural_key``. They are
    numbered by slice and then by natural key, so the result is deterministic across clusters and retries.
    By default the slices are ranges of the natural key's hash, which distributes any data evenly; pass an integer
    expression as ``slice_by`` to override them. ``df`` is read more than once, so cache it first.
    """
    if key_col not in df.columns:
        df = df.withColumn(key_col, lit(None).cast("bigint"))
    order_by = list(natural_key)
    if slice_by is None:
        slice_bits = min(
            (shuffle_partitions(df.sparkSession) * _SLICES_PER_PARTITION).bit_length(),
            _MAX_SLICE_BITS,
        )
        key_hash = xxhash64(*natural_key)
        slice_by = shiftrightunsigned(key_hash, 64 - slice_bits).cast("int")
        order_by = [key_hash, *order_by]
    sliced = df.withColumn("_slice", slice_by)
    is_new = col(key_col).isNull()

    slice_stats = (
        sliced.groupBy("_slice").agg(count_if(is_new), F.max(key_col)).collect()
    )
    slice_counts = {slice_id: new_count for slice_id, new_count, _ in slice_stats}
    max_key = max(
        [
            last_key,
            *(slice_max for _, _, slice_max in slice_stats if slice_max is not None),
        ]
    )

    position = row_number().over(Window.partitionBy("_slice").orderBy(*order_by))
    numbered = (
        sliced.filter(is_new)
        .withColumn(key_col, _slice_offset(slice_counts, max_key) + position)
        .drop("_slice")
    )
    added_count = sum(slice_counts.values())
    return KeyAssignment(
        df.filter(~is_new).unionByName(numbered), added_count, max_key + added_count
    )


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number ordered by ``order_by``."""
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
    sliced = materialize(
        _assign_range_slices(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, position)
    )
    slice_counts = dict(sliced.groupBy("_slice").count().collect())
    return sliced.withColumn(
        output_col, _slice_offset(slice_counts) + col(output_col)
    ).drop("_slice")


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer column ``value_col`` over all preceding rows. ``order_by`` must have no ties."""
    sliced = materialize(_assign_range_slices(df, order_by))
    slice_totals = dict(sliced.groupBy("_slice").agg(F.sum(value_col)).collect())
    running_total = F.sum(value_col).over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return sliced.withColumn(
        output_col, _slice_offset(slice_totals) + running_total - col(value_col)
    ).drop("_slice")


def _assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``_slice``.

    Spark resamples the range bounds for every action, so callers must materialize the result.
    """
    return df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())


def _slice_offset(slice_totals: Mapping[int, int], start: int = 0) -> Column:
    first_slice = min(slice_totals, default=0)
    last_slice = max(slice_totals, default=0)
    offsets = accumulate(
        (slice_totals.get(slice_id, 0) for slice_id in range(first_slice, last_slice)),
        initial=start,
    )
    # Use one string literal, which Spark folds into a constant array; a list would cost a JVM call per element.
    return split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        col("_slice") - first_slice
    ]
