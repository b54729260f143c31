"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbstar.storage.locations import Location

# Concurrent jobs share the session config, so temporary overrides need a lock.
_CACHE_LOCK = threading.Lock()


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. A local session that names none gets one in its warehouse."""
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/curbstar-scratch"
    return Location(spark, root_dir)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a new location under the scratch root. Its name is unique and a valid SQL identifier."""
    return get_scratch_root(spark) / f"{prefix}_{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a new scratch directory and delete it on exit."""
    temp_dir = new_scratch_folder(spark, "temporary")
    try:
        yield temp_dir
    finally:
        temp_dir.file_system.delete(temp_dir.hadoop_path, True)


def materialize(df: DataFrame, parent_dir: Location | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back.

    This truncates the lineage like a checkpoint, and also gives downstream steps column pruning and accurate
    size statistics for broadcast joins. Unless ``parent_dir`` is given, the files are deleted on application exit.
    """
    spark = df.sparkSession
    output_dir = (parent_dir or get_scratch_root(spark)) / f"rows_{uuid.uuid4().hex}"
    df.write.parquet(output_dir.path)
    if not parent_dir:
        output_dir.file_system.deleteOnExit(output_dir.hadoop_path)
    return spark.read.schema(df.schema).parquet(output_dir.path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up shuffle files when each job ends instead of at the next garbage collection."""
    with _temporarily_enable(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    ):
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame and unpersist it on exit. Lost partitions are recomputed from their lineage.

    AQE is allowed to coalesce the cached partitions. By default Spark would keep every shuffle partition,
    and each downstream stage would launch one task per partition, even for very little data.
    """
    with _CACHE_LOCK, _temporarily_enable(
        df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def _temporarily_enable(spark: SparkSession, config_key: str) -> Iterator[None]:
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)
