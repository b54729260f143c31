"""Top-ranked rows per group. Each task prunes rows before the shuffle, so hot keys do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def top_row_by(precedence: Sequence[str], attributes: Sequence[str]) -> Column:
    """Build an aggregate that returns the attributes of the highest row by ``precedence`` as a struct.

    ``precedence`` holds SQL expressions. Remaining ties are broken by the attribute values, with nulls lowest,
    so the result is deterministic regardless of input order.
    """
    rank_exprs = [
        f"{expression} AS _rank{position}"
        for position, expression in enumerate(precedence)
    ]
    return expr(f"max(struct({', '.join([*rank_exprs, *attributes])}))")


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return one row per key with the attributes of its top-ranked row. Null is treated as a regular key value."""
    top_rows_df = df.groupBy(*keys).agg(
        top_row_by(precedence, attributes).alias("_best")
    )
    return top_rows_df.select(*keys, *(f"_best.{name}" for name in attributes))


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group with a 1-based rank in ``place``. ``order_by`` must not produce ties."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
