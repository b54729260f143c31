"""Exact profiling of columns and dimension attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnull,
    length,
    lit,
    struct,
    when,
)

from curbstar.functions.measures import or_zero
from curbstar.operators.joins import lookup_join
from curbstar.star.dimensions import Dimension
from curbstar.storage.scratch import materialize


def _cells(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with the column's ``position`` and its ``value`` as a string."""
    casts_sql = ", ".join(f"string(`{name}`)" for name in columns)
    return df.selectExpr(*keys, f"posexplode(array({casts_sql})) AS (position, value)")


def _label_column_stats(
    stats: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Replace the positions in ``stats`` with column names, keeping a row per column even for empty input."""
    names = stats.sparkSession.tvf.posexplode(lit(list(columns))).toDF(
        "position", label
    )
    return names.join(stats, "position", "left").drop("position")


def _sum_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, length range and most frequent value in one scan."""
    value = col("value")
    frequencies = _cells(df, df.columns).groupBy("position", "value").count()
    most_frequent = F.min(
        when(value.isNotNull(), struct((-col("count")).alias("rarity"), value))
    )
    stats = frequencies.groupBy("position").agg(
        _sum_where(value.isNull()).alias("null_count"),
        _sum_where(value.isNotNull()).alias("filled_count"),
        count(value).alias("distinct_count"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )
    count_cols = ["null_count", "filled_count", "distinct_count", "top_count"]
    return _label_column_stats(stats, df.columns, "column_name").fillna(0, count_cols)


def measure_column_drift(deliveries: DataFrame, baseline: int) -> DataFrame:
    """Measure the distribution drift of each column in each delivery against batch number ``baseline``.

    ``unseen_share`` is the fraction of rows whose value is absent from the baseline, counting null as a value.
    ``distance`` is the total variation distance: the fraction of rows that must change for the distributions
    to match. It is near 1 for identifiers and dates, so compare it with that of earlier deliveries.
    """
    columns = [name for name in deliveries.columns if name != "batch_no"]
    batch_sizes = materialize(
        deliveries.groupBy("batch_no").agg(count("*").alias("rows"))
    )
    counts = (
        _cells(deliveries, columns, ["batch_no"])
        .groupBy("batch_no", "position", "value")
        .count()
    )
    is_baseline = col("batch_no") == baseline
    share = col("count") / col("rows")
    # Each window partition has at most one row per delivery, regardless of how often the value occurs.
    baseline_share = or_zero(
        F.max(when(is_baseline, share)).over(Window.partitionBy("position", "value"))
    )
    with_baseline = lookup_join(
        counts, batch_sizes, ["batch_no"], key_source=deliveries
    ).withColumn("usual", baseline_share)

    def share_where(condition: Column) -> Column:
        return or_zero(_sum_where(condition)) / F.sum("count")

    return (
        with_baseline.filter(~is_baseline)
        .groupBy("batch_no", lit(columns)[col("position")].alias("column_name"))
        .agg(
            share_where(isnull("value")).alias("null_share"),
            share_where(col("usual") == 0).alias("unseen_share"),
            F.sum(greatest(share - col("usual"), lit(0))).alias("distance"),
        )
    )


def count_attribute_conflicts(tickets: DataFrame, dimension: Dimension) -> DataFrame:
    """For each attribute, count the members whose tickets have conflicting values or only nulls."""
    keys = dimension.natural_key
    attributes = dimension.attributes
    distinct_values = _cells(
        tickets.select(*dimension.columns).distinct(), attributes, keys
    ).distinct()
    values_per_member = distinct_values.groupBy(*keys, "position").agg(
        count("value").alias("values")
    )
    stats = values_per_member.groupBy("position").agg(
        count("*").alias("members"),
        count_if(col("values") > 1).alias("conflicting_members"),
        count_if(col("values") == 0).alias("empty_members"),
        F.max("values").alias("max_values"),
    )
    count_cols = [or_zero(name).alias(name) for name in stats.columns[1:]]
    labeled_stats = _label_column_stats(stats, attributes, "attribute")
    return labeled_stats.select(
        lit(dimension.name).alias("dimension"), "attribute", *count_cols
    )
