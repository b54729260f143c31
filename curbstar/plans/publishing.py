"""Export the star's five tables to stable locations for tools that read by path.

All tables are exported as Parquet, so every reader sees ``event_time`` as a timestamp. Only partitions that
changed since the last publication are written. Each is staged and then moved into place. Replaced data is
moved to ``_superseded``, alongside the table folders, for cleanup by a retention policy.
"""

import uuid

from curbstar.session import run_concurrently
from curbstar.star.store import Star
from curbstar.storage.locations import Location
from curbstar.storage.tables import Table, TableSpec

# Marker file in each published partition that records the version of its source partition.
_SOURCE_MARKER = "_SOURCE"


def publish_folders(star: Star, target: Location) -> None:
    """Sync ``target/<table>`` to exactly match each table's current rows. Rerun to recover from a failure."""
    publication_id = uuid.uuid4().hex
    staging = target / "_staging" / publication_id
    superseded = target / "_superseded" / publication_id

    def publish(table: Table) -> None:
        _publish_table(
            table,
            *(folder / table.spec.name for folder in (target, staging, superseded)),
        )

    *dimension_tables, fact_table = star.tables
    run_concurrently(star.spark, publish, dimension_tables)
    publish(fact_table)


def _publish_table(
    table: Table, target: Location, staging: Location, superseded: Location
) -> None:
    spec = table.spec
    version = table.current()
    depth = len(table.spec.partition_by)
    placements = version.changes.layout().partitions.items()
    source_markers = {
        name: f"{version.folder.uri} {placement.altered}"
        for name, placement in placements
        if placement.folder is not None
    }
    stale_partitions = [
        name
        for name, marker in source_markers.items()
        if _read_source_marker(target / name) != marker
    ]
    if stale_partitions:
        df = (
            table.read_partitions(
                [spec.partition_of(name) for name in stale_partitions]
            )
            if depth
            else table.read()
        )
        TableSpec(spec.name, spec.schema, "parquet", spec.partition_by).write(
            df, staging, rebalance=False
        )
    for name in stale_partitions:
        (staging / name / _SOURCE_MARKER).write_text(source_markers[name])
        if (target / name).exists():
            (target / name).move_to(superseded / "replaced" / name)
        (staging / name).move_to(target / name)
    for level in range(1, depth + 1):
        for name in target.list_paths(level):
            if not any(
                f"{source_partition}/".startswith(f"{name}/")
                for source_partition in source_markers
            ):
                (target / name).move_to(superseded / "emptied" / name)
    target.file_system.mkdirs(target.hadoop_path)


def _read_source_marker(partition: Location) -> str | None:
    return (
        (partition / _SOURCE_MARKER).read_text()
        if (partition / _SOURCE_MARKER).exists()
        else None
    )
