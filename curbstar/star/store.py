"""Storage and catalog registration for the five star schema tables under one root location."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbstar.session import run_concurrently
from curbstar.star.dimensions import DIMENSIONS, KEY_COLUMNS, Dimension
from curbstar.star.facts import FACTS, Members, with_members
from curbstar.star.staging import apply_am_pm
from curbstar.storage import catalog
from curbstar.storage.editions import VersionedFolders, read_version_properties, publish
from curbstar.storage.locations import Location
from curbstar.storage.tables import Table, TableSpec

DEFAULT_DATABASE = "parking"


class Build:
    """A directory of tables from one initial load and its incremental loads, all sharing the same surrogate keys."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.dimensions = {
            dimension: Table(folder, dimension.table) for dimension in DIMENSIONS
        }
        self.facts = Table(folder, FACTS)
        self.tables = [*self.dimensions.values(), self.facts]

    def members(self, dimensions: Sequence[Dimension] = DIMENSIONS) -> Members:
        return {
            dimension: self.dimensions[dimension].read() for dimension in dimensions
        }


class Star:
    """A star schema stored at ``location``. All state is persisted in files there, so any session can open it.

    Tables resolve to the latest published build. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str = DEFAULT_DATABASE
    ) -> None:
        self.spark = spark
        self.location = Location(spark, location)
        self.database = database
        self._builds = VersionedFolders(self.location, "build")
        self._build = Build(self.location)

    @property
    def build(self) -> Build:
        folder = self._builds.current()
        if folder and folder.path != self._build.folder.path:
            self._build = Build(folder)
        return self._build

    @property
    def dimensions(self) -> dict[Dimension, Table]:
        return self.build.dimensions

    @property
    def facts(self) -> Table:
        return self.build.facts

    @property
    def tables(self) -> list[Table]:
        """The four dimension tables followed by the fact table."""
        return self.build.tables

    def side_table(self, spec: TableSpec) -> Table:
        """Return an auxiliary table that is stored in the current build and deleted with it."""
        return Table(self.build.folder, spec)

    def properties(self) -> dict:
        """Return the options used to create the current build."""
        return read_version_properties(self.build.folder)

    def on_its_clock(self, tickets: DataFrame) -> DataFrame:
        """Apply the same AM/PM handling to ticket times as the initial load did."""
        return apply_am_pm(tickets, self.properties().get("true_clock", False))

    @contextmanager
    def rebuilding(self, **properties: object) -> Iterator[Build]:
        """Yield an empty build that atomically replaces the current one if the block succeeds.

        The previous build is deleted only if this instance created it. Others are left to a retention policy.
        """
        build = Build(self._builds.begin())
        yield build
        publish(build.folder, properties)
        self.define_names()
        self._builds.discard_own()

    def superseded(self) -> list[Location]:
        """List directories that a retention policy may delete: old builds, old versions and replaced partitions."""
        return self._builds.superseded() + [
            folder for table in self.tables for folder in table.superseded()
        ]

    def members(self, dimensions: Sequence[Dimension] = DIMENSIONS) -> Members:
        """Read the given dimension tables."""
        return self.build.members(dimensions)

    def ticket_facts(self, dimensions: Sequence[Dimension] = DIMENSIONS) -> DataFrame:
        """Return the stored facts joined to their dimensions, as input for reports.

        Each dimension adds a join, so pass only those the report needs.
        """
        build = self.build
        return with_members(build.facts.read(), build.members(dimensions))

    def fact_listing(self) -> DataFrame:
        """Return each fact's summons number, event time, natural keys, fine and partition columns."""
        columns = [
            "summons_number",
            "event_time",
            *KEY_COLUMNS,
            "fine_amount",
            *FACTS.partition_by,
        ]
        return self.ticket_facts().select(*columns)

    def define_names(self) -> None:
        """Drop the star schema's catalog entries and register the five tables of the current build.

        The fact table is dropped first and registered last, so SQL can never join it to another build's dimensions.
        """
        catalog.create_database(self.database, self.location)
        catalog.drop_tables_in_folder(self.database, self.location, first=FACTS.name)
        *dimensions, facts = self.tables
        run_concurrently(
            self.spark,
            lambda table: catalog.define_table(table, self.database),
            dimensions,
        )
        catalog.define_table(facts, self.database)

    def refresh_names(self, tables: Iterable[Table] | None = None) -> None:
        """Refresh the catalog entries for the given tables (all five by default)."""
        if not catalog.is_table_in_folder(
            self.database, FACTS.name, self.facts.location
        ):
            self.define_names()
        run_concurrently(
            self.spark,
            lambda table: catalog.refresh_table(table, self.database),
            tables or self.tables,
        )
