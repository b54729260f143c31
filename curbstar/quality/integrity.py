"""Referential integrity checks between a star's facts and dimensions, using only its five tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from curbstar.functions.measures import or_zero
from curbstar.operators.stack import union_by_name
from curbstar.star.dimensions import Dimension
from curbstar.star.facts import Members


def check_integrity(facts: DataFrame, members: Members) -> DataFrame:
    """Count the rows, duplicate keys, orphan facts and unused keys for each dimension.

    A valid star has no duplicate keys and no orphans. Unused keys are expected: a member with a null in its
    natural key is never referenced by a fact.
    """
    return union_by_name(
        _check_dimension(facts, dimension, df) for dimension, df in members.items()
    )


def _check_dimension(
    facts: DataFrame, dimension: Dimension, members: DataFrame
) -> DataFrame:
    # Count both sides in one aggregation to avoid a join; partial aggregation in each task handles hot keys.
    key = dimension.surrogate_key
    key_occurrences = members.selectExpr(key, "1 AS held", "0 AS used").union(
        facts.selectExpr(key, "0", "1")
    )
    key_counts = key_occurrences.groupBy(key).agg(
        F.sum("held").alias("held"), F.sum("used").alias("used")
    )
    member_count = col("held")
    fact_count = col("used")
    return key_counts.agg(
        lit(dimension.name).alias("dimension"),
        or_zero(F.sum(member_count)).alias("members"),
        count_if(member_count > 1).alias("repeated_keys"),
        or_zero(F.sum(when(member_count == 0, fact_count))).alias("orphan_facts"),
        count_if(fact_count == 0).alias("unused_keys"),
    )
