"""Parquet and ORC tables with a declared schema.

Spark cannot overwrite files that the same plan reads, and a failed overwrite loses the existing data.
A table is therefore replaced by writing a new version directory and marking it as published.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbstar.operators.conform import conform_to_schema
from curbstar.session import run_concurrently
from curbstar.storage.changes import ChangeLog
from curbstar.storage.editions import VersionedFolders, read_version_properties, publish
from curbstar.storage.locations import Location

Partition = tuple[int, ...]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout. Partition columns are integers and come last in the schema.

    The catalog records the size of a partitioned table only if it is ``small``, so that SQL can broadcast it.
    """

    name: str
    schema: StructType
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    small: bool = False

    def folder_of(self, partition: Partition) -> str:
        """Return the partition's relative path, such as ``year=2023/month=7``."""
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition, strict=True)
        )

    def partition_of(self, partition_path: str) -> Partition:
        """Parse partition values from a relative path. The inverse of :meth:`folder_of`."""
        return tuple(
            int(segment.partition("=")[2])
            for segment in partition_path.split("/")
            if segment
        )

    def no_rows(self, spark: SparkSession) -> DataFrame:
        return conform_to_schema(spark.range(0).select(), self.schema)

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns, so small partitions get one file and large ones are split across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def write(
        self, df: DataFrame, output_dir: Location, rebalance: bool = True
    ) -> None:
        """Write the DataFrame to a new directory, resolving columns by name."""
        df = conform_to_schema(df, self.schema)
        if rebalance:
            df = self.rebalanced(df)
        df.write.format(self.file_format).partitionBy(*self.partition_by).save(
            output_dir.path
        )


@dataclass(frozen=True)
class Version:
    """A table version, stored in a numbered directory. A draft also holds the properties to publish with it."""

    spec: TableSpec
    folder: Location
    draft_properties: Mapping[str, object] = field(default_factory=dict)

    @property
    def changes(self) -> ChangeLog:
        return ChangeLog(self.folder, len(self.spec.partition_by))

    def publish(self) -> Version:
        """Atomically publish this version and its properties, making it the table's current version."""
        publish(self.folder, self.draft_properties)
        return self

    def read(self) -> DataFrame:
        """Read a snapshot of this version. Later changes and versions are not visible in the result."""
        reader = self.folder.spark.read.format(self.spec.file_format).schema(
            self.spec.schema
        )
        # Partitions written by different changes have different parent directories, which Spark rejects by default.
        reader = reader.options(
            basePath=self.folder.path, ignoreInvalidPartitionPaths=True
        )
        return reader.load([location.path for location in self.changes.paths()])


class Table:
    """A versioned table defined by ``spec`` and stored at ``root / spec.name``."""

    def __init__(self, root: Location, spec: TableSpec) -> None:
        self.spark = root.spark
        self.spec = spec
        self.location = root / spec.name
        self._versions = VersionedFolders(self.location, "v")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._versions.current() is not None

    def current(self) -> Version:
        """Return the latest published version."""
        if version_dir := self._versions.current():
            return Version(self.spec, version_dir)
        raise FileNotFoundError(f"no table has been stored at {self.location.path}")

    def properties(self) -> dict:
        """Return the current version's properties, or an empty dict if no version is published."""
        version_dir = self._versions.current()
        return read_version_properties(version_dir) if version_dir else {}

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.current().read()

    def partitions(self) -> list[Partition]:
        """List the non-empty partitions."""
        placements = self.current().changes.layout().partitions
        return [
            self.spec.partition_of(path)
            for path, placement in placements.items()
            if placement.folder is not None
        ]

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read only the given partitions, using partition pruning."""
        values = ", ".join(
            f"({', '.join(f'{value:d}' for value in partition)})"
            for partition in partitions
        )
        return self.read().filter(
            f"({', '.join(self.spec.partition_by)}) IN ({values})"
            if values
            else "false"
        )

    def draft(self, df: DataFrame, **properties: object) -> Version:
        """Write the next version without publishing it. ``df`` may be derived from the current version."""
        version = Version(self.spec, self._versions.begin(), properties)
        self.spec.write(df, version.folder)
        return version

    def replace(self, df: DataFrame, **properties: object) -> Version:
        """Overwrite the whole table. If the write fails, the table is unchanged."""
        return self.draft(df, **properties).publish()

    def append(self, df: DataFrame, change_id: str | None = None) -> None:
        """Append rows, creating the table if needed. Repeating a ``change_id`` is a no-op."""
        self.replace_partitions(df, (), change_id)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        change_id: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Truncate the given partitions and append ``df``. Defaults to a dynamic partition overwrite."""
        if partitions is None and not self.spec.partition_by:
            raise ValueError(
                f"{self.spec.name} has no partitions; replace the whole table"
            )
        partition_paths = (
            None
            if partitions is None
            else [self.spec.folder_of(partition) for partition in partitions]
        )
        version = self.current() if self.exists() else self.replace(df.limit(0))
        write_fn = partial(self.spec.write, df, rebalance=rebalance)
        version.changes.apply(change_id or uuid.uuid4().hex, write_fn, partition_paths)

    def rewrite_partitions(self, partition_dfs: Mapping[Partition, DataFrame]) -> None:
        """Overwrite each partition with its DataFrame in a single commit. Each task writes one file without sorting."""
        spec = self.spec

        def write_partition(staging_dir: Location, partition: Partition) -> None:
            df = conform_to_schema(partition_dfs[partition], spec.schema).drop(
                *spec.partition_by
            )
            df.write.format(spec.file_format).save(
                (staging_dir / spec.folder_of(partition)).path
            )

        def write_all(staging_dir: Location) -> None:
            run_concurrently(
                self.spark, partial(write_partition, staging_dir), partition_dfs
            )

        self.current().changes.apply(
            uuid.uuid4().hex, write_all, [spec.folder_of(p) for p in partition_dfs]
        )

    def has_change(self, change_id: str) -> bool:
        """Return whether ``change_id`` has been committed since the table was last replaced."""
        return self.current().changes.contains(change_id)

    def superseded(self) -> list[Location]:
        """List the directories of old versions and overwritten partitions, which a retention policy may delete."""
        return self._versions.superseded() + self.current().changes.vacated()

    def discard_own_versions(self) -> None:
        """Delete the superseded versions written by this instance, except the latest, which may still be in use.

        Long-running jobs call this to keep old snapshots from accumulating.
        """
        self._versions.discard_own(spare=1)
