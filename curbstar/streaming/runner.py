"""Streaming file sources and sinks, and a runner for streaming queries with a post-commit batch step."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from curbstar.operators.merge import split_by_keys
from curbstar.storage.locations import Location
from curbstar.storage.tables import Table

ARRIVAL = "arrival"

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    # State outgrows the heap at scale; RocksDB keeps it on disk and uploads only each commit's changes.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric costs a read before every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream, oldest first. ``path`` may be a directory or a single file."""
    # Spark accepts a single file only if partition discovery is disabled.
    reader = spark.readStream.schema(schema).option(
        "recursiveFileLookup", Location(spark, path).is_file()
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A stream writer, its post-commit hook, and a function that reads its output.

    The hook is idempotent and depends only on persisted state, so if a run stops between a commit
    and its hook, the next run recovers.
    """

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    after_commit: Callable[[], None] = lambda: None

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the stored result."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self.after_commit()
        return self.result()

    def follow(
        self, interval_seconds: int = 60, until: Callable[[], bool] = lambda: False
    ) -> None:
        """Run the query with a processing-time trigger, stopping when ``until`` returns true."""
        query = self._start(processingTime=f"{interval_seconds} seconds")
        try:
            processed_offsets = None
            while not until() and not query.awaitTermination(interval_seconds):
                progress = query.lastProgress
                end_offsets = progress and [
                    source.endOffset for source in progress.sources
                ]
                if end_offsets != processed_offsets:
                    self.after_commit()
                    processed_offsets = end_offsets
        finally:
            query.stop()

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        """Start the query with state store defaults for any unset configs. The query keeps its own copy of them."""
        conf = self.spark.conf
        unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, _STATE_DEFAULTS[key])
        try:
            return self.writer.trigger(**trigger).start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def append_to_folder(
    df: DataFrame, base_dir: Location, partition_by: tuple[str, ...] = ()
) -> StreamJob:
    """Create a job that appends each row exactly once to Parquet files in ``base_dir/rows``."""
    spark = base_dir.spark
    output_dir = base_dir / "rows"
    writer = df.writeStream.format("parquet").partitionBy(*partition_by)
    writer = writer.options(
        path=output_dir.path, checkpointLocation=(base_dir / "checkpoint").path
    )

    def read_output() -> DataFrame:
        if not output_dir.list_names():
            return spark.createDataFrame([], df.schema)
        return spark.read.schema(df.schema).parquet(output_dir.path).select(*df.columns)

    return StreamJob(spark, writer, read_output)


def land_micro_batches(
    df: DataFrame, base_dir: Location, partition_by: tuple[str, ...] = ()
) -> StreamJob:
    """Create a job that writes rows partitioned by ``arrival``, for a downstream batch step to process.

    ``arrival`` is the micro-batch ID, which increases across restarts and is stable on replay, unlike wall-clock time.
    """

    def get_micro_batch_id(placeholder: pa.Array) -> pa.Array:
        return pa.repeat(
            int(TaskContext.get().getLocalProperty("streaming.sql.batchId")),
            len(placeholder),
        )

    tagged_df = df.withColumn(
        ARRIVAL, arrow_udf(get_micro_batch_id, "bigint")(lit(True))
    )
    return append_to_folder(tagged_df, base_dir, (*partition_by, ARRIVAL))


def aggregate_into_table(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Create a job that incrementally maintains an aggregate table.

    ``df`` has the table's columns, and ``aggregate_fn`` reduces rows with the same ``keys`` to one. Each table
    version is published with the ID of the last micro-batch it includes, which makes the merge idempotent.
    """
    landing_job = land_micro_batches(df, table.location / "_arrivals")

    def merge_pending_batches() -> None:
        pending_df = landing_job.result().filter(
            col(ARRIVAL) > table.properties().get("last_arrival", -1)
        )
        (max_batch_id,) = pending_df.agg(F.max(ARRIVAL)).first()
        if not table.exists():
            table.replace(
                aggregate_fn(pending_df),
                last_arrival=-1 if max_batch_id is None else max_batch_id,
            )
        elif max_batch_id is not None:
            with split_by_keys(table.read(), pending_df, keys) as (
                matched_df,
                unmatched_df,
            ):
                merged_df = aggregate_fn(
                    matched_df.unionByName(pending_df.drop(ARRIVAL))
                )
                table.replace(
                    unmatched_df.unionByName(merged_df), last_arrival=max_batch_id
                )
            table.discard_own_versions()

    return replace(landing_job, after_commit=merge_pending_batches, result=table.read)
