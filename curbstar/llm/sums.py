"""Distributed element-wise summation of fixed-shape arrays computed per partition."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from curbstar.llm.tasks import ship_library

SHARD_SCHEMA = "shard int, task_group int, content binary"

_SHARD_LENGTH = 1 << 14
_TASKS_PER_GROUP = 1024


def sum_partition_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    *shape: int
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's batches and sum the resulting arrays."""
    ship_library(df.sparkSession)
    return sum_shards(
        df.mapInArrow(lambda batches: [to_shards(partition_fn(batches))], SHARD_SCHEMA),
        *shape
    )


def to_shards(array: np.ndarray) -> pa.RecordBatch:
    """Split a task's array into ``SHARD_SCHEMA`` rows, omitting all-zero shards."""
    flat = array.astype(np.float64, copy=False).ravel()
    shards = enumerate(np.split(flat, range(_SHARD_LENGTH, len(flat), _SHARD_LENGTH)))
    nonzero_shards = {
        shard_id: shard.tobytes() for shard_id, shard in shards if shard.any()
    }
    group = TaskContext.get().partitionId() // _TASKS_PER_GROUP
    return _build_shard_batch(
        list(nonzero_shards), group, list(nonzero_shards.values())
    )


def sum_shards(shards: DataFrame, *shape: int) -> np.ndarray:
    """Sum shards within each task group, then across groups, and collect the result to the driver."""
    for keys in (["shard", "task_group"], ["shard"]):
        shards = shards.groupBy(keys).applyInArrow(_sum_shard_group, SHARD_SCHEMA)
    total = np.zeros(math.prod(shape))
    for shard_id, _, content in shards.collect():
        total[shard_id * _SHARD_LENGTH : (shard_id + 1) * _SHARD_LENGTH] = (
            np.frombuffer(content)
        )
    return total.reshape(shape)


def _sum_shard_group(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(content.as_buffer()) for content in group["content"])
    return pa.table(
        _build_shard_batch([group["shard"][0].as_py()], 0, [total.tobytes()])
    )


def _build_shard_batch(
    shard_ids: list[int], task_group: int, contents: list[bytes]
) -> pa.RecordBatch:
    schema = pa.schema(
        {"shard": pa.int32(), "task_group": pa.int32(), "content": pa.binary()}
    )
    return pa.record_batch(
        [shard_ids, [task_group] * len(shard_ids), contents], schema=schema
    )
