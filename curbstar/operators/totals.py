"""Add a grand total column to a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstar.storage.scratch import materialize


def with_grand_total(df: DataFrame, measure_col: str, output_col: str) -> DataFrame:
    """Add the sum of ``measure_col`` over all rows. The input is computed once and never moved to one partition."""
    materialized_df = materialize(df)
    return materialized_df.withColumn(
        output_col, materialized_df.agg(F.sum(measure_col)).scalar()
    )
