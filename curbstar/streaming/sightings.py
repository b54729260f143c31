"""Deduplication for streams that may deliver the same row any number of times."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, regardless of how far apart the duplicates arrive."""
    return deduplicate_arrow_batches(stream_df, keys).dropDuplicates(list(keys))


def deduplicate_arrow_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle.

    Unlike a batch query, a streaming query does no map-side deduplication before shuffling to the state store,
    so all duplicates of a row would be sent to one task. Only the key columns pass through Python.
    """

    def is_first_occurrence(key_array: pa.Array) -> pa.Array:
        key_names = [field.name for field in key_array.type]
        indexed_keys = pa.table(
            [*key_array.flatten(), np.arange(len(key_array))],
            names=[*key_names, "_row"],
        )
        first_indices = indexed_keys.group_by(key_names, use_threads=False).aggregate(
            [("_row", "min")]
        )["_row_min"]
        return pa.array(
            np.bincount(first_indices.to_numpy(), minlength=len(key_array)) > 0
        )

    return df.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(struct(*keys))
    )
