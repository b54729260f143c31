"""Register stored tables in the session catalog so they can be queried with SQL."""

import json

from pyspark.sql import SparkSession

from curbstar.storage.locations import Location
from curbstar.storage.tables import Table, Version

# Table property that records the last change whose partitions were synced to the catalog.
_LAST_CHANGE_PROPERTY = "curbstar.change"


def quote_identifier(*parts: str) -> str:
    """Build a qualified SQL identifier with each part quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_database(database: str, location: Location) -> None:
    """Create the database if it does not exist."""
    location.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {_sql_literal(location.uri)}"
    )


def define_table(table: Table, database: str) -> None:
    """Register the current version as an external table, replacing any existing catalog entry.

    Partitions are registered under a staging name first, so queries never see a partially registered table.
    """
    spark = table.spark
    spec = table.spec
    version = table.current()
    name = quote_identifier(database, spec.name)
    staging_name = (
        quote_identifier(database, f"{spec.name}__draft") if spec.partition_by else name
    )
    partitioning = (
        f"PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
    )
    _drop(spark, staging_name)
    spark.sql(
        f"CREATE TABLE {staging_name} ({spec.schema.toDDL()}) USING {spec.file_format} {partitioning} "
        f"LOCATION {_sql_literal(version.folder.uri)}"
    )
    if spec.partition_by:
        _update_partitions(staging_name, version, known_change=-1)
        _drop(spark, name)
        spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def refresh_table(table: Table, database: str) -> None:
    """Update the catalog entry after a load, without dropping it while queries may be running.

    The table is re-registered if it is missing or its partitions belong to another version.
    """
    spark = table.spark
    name = quote_identifier(database, table.spec.name)
    version = table.current()
    metadata = _describe_external(spark, name)
    if metadata and not table.spec.partition_by:
        if metadata["location"] != version.folder.uri:
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_sql_literal(version.folder.uri)}"
            )
    elif metadata and metadata["location"] == version.folder.uri:
        _update_partitions(
            name,
            version,
            int(metadata.get("table_properties", {}).get(_LAST_CHANGE_PROPERTY, -1)),
        )
    else:
        define_table(table, database)
    spark.catalog.refreshTable(name)


def is_table_in_folder(database: str, table_name: str, folder: Location) -> bool:
    """Return whether the table is external and located under ``folder``."""
    metadata = _describe(folder.spark, quote_identifier(database, table_name))
    return metadata.get("type") == "EXTERNAL" and metadata["location"].startswith(
        f"{folder.uri}/"
    )


def drop_tables_in_folder(database: str, folder: Location, first: str) -> None:
    """Drop all external tables under ``folder``, starting with ``first``. Data files are not deleted."""
    tables = folder.spark.sql(f"SHOW TABLES IN {quote_identifier(database)}").collect()
    for name in sorted(
        (row.tableName for row in tables if not row.isTemporary),
        key=lambda name: name != first,
    ):
        if is_table_in_folder(database, name, folder):
            folder.spark.sql(f"DROP TABLE {quote_identifier(database, name)}")


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe(spark: SparkSession, name: str) -> dict:
    if not spark.catalog.tableExists(name):
        return {}
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )


def _describe_external(spark: SparkSession, name: str) -> dict:
    """Return the table's catalog metadata, if any. Raise for managed tables, since dropping one deletes its data."""
    metadata = _describe(spark, name)
    if metadata and metadata["type"] != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    return metadata


def _drop(spark: SparkSession, name: str) -> None:
    if _describe_external(spark, name):
        spark.sql(f"DROP TABLE {name}")


def _update_partitions(name: str, version: Version, known_change: int) -> None:
    """Add, repoint or drop partitions whose location changed after ``known_change``. Atomic per partition."""
    spark = version.folder.spark
    manifest = version.changes.layout()
    if manifest.number == known_change:
        return
    changed = {
        partition: entry.folder
        for partition, entry in manifest.partitions.items()
        if entry.placed > known_change
    }
    registered = (
        {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        if changed
        else set()
    )
    add_clauses, alter_clauses = [], []
    for partition, folder in changed.items():
        partition_spec = f"PARTITION ({partition.replace('/', ', ')})"
        if folder is None:
            alter_clauses.append(f"DROP IF EXISTS {partition_spec}")
        elif partition in registered:
            alter_clauses.append(
                f"{partition_spec} SET LOCATION {_sql_literal((version.folder / folder).uri)}"
            )
        else:
            add_clauses.append(
                f"{partition_spec} LOCATION {_sql_literal((version.folder / folder).uri)}"
            )
    if add_clauses:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
    for clause in alter_clauses:
        spark.sql(f"ALTER TABLE {name} {clause}")
    if version.spec.small:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
    spark.sql(
        f"ALTER TABLE {name} SET TBLPROPERTIES ('{_LAST_CHANGE_PROPERTY}' = '{manifest.number:d}')"
    )
