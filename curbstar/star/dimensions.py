"""The four dimensions, with their natural keys and the precedence rules for selecting member attributes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from curbstar import schemas
from curbstar.functions.times import calendar_attributes, month_index
from curbstar.operators.ranking import deduplicate_by_key
from curbstar.storage.tables import TableSpec

# Each member takes its attributes from the ticket that ranks highest by these expressions.
LATEST_TICKET = ("event_time", "summons_number")
SHORTEST_DESCRIPTION = (
    "-coalesce(length(violation_description), -1)",
    "summons_number",
)


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table with one member per natural key, including keys that contain nulls.

    ``fixed`` lists the attributes that retain their original value when later batches are merged (SCD Type 0).
    """

    name: str
    table: TableSpec
    natural_key: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    fixed: tuple[str, ...] = ()

    @property
    def surrogate_key(self) -> str:
        return f"{self.name}_sk"

    @property
    def member_schema(self) -> StructType:
        """Schema of the natural key and attribute columns, in table order."""
        return StructType(
            [field for field in self.table.schema if field.name != self.surrogate_key]
        )

    @property
    def columns(self) -> list[str]:
        return self.member_schema.names

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name not in self.natural_key]

    @property
    def append_only(self) -> bool:
        """Whether members are immutable once written."""
        return False

    def key_slices(self) -> Column | None:
        """Return the bounded bucket expression that orders surrogate key assignment, if the natural key has one."""
        return None

    def members(self, tickets: DataFrame) -> DataFrame:
        """Extract dimension members, without surrogate keys, from tickets that have an event time.

        Duplicates do not affect which ticket is selected, so the input needs no prior deduplication and only
        this dimension's columns are read.
        """
        return deduplicate_by_key(
            tickets, self.natural_key, self.precedence, self.attributes
        )


class TimeDimension(Dimension):
    """A minute-grain time dimension whose attributes are all derived from the natural key."""

    @property
    def append_only(self) -> bool:
        return True

    def key_slices(self) -> Column:
        """Bucket by month. Chronologically ordered surrogate keys keep the table small enough to broadcast."""
        return month_index("event_time")

    def members(self, tickets: DataFrame) -> DataFrame:
        return (
            tickets.select("event_time")
            .distinct()
            .withColumns(calendar_attributes("event_time"))
        )


VEHICLE = Dimension(
    "vehicle",
    TableSpec("dim_vehicle", schemas.DIM_VEHICLE),
    natural_key=("plate_id", "plate_type"),
    precedence=LATEST_TICKET,
)
VIOLATION = Dimension(
    "violation",
    TableSpec("dim_violation", schemas.DIM_VIOLATION),
    natural_key=("violation_code", "violation_precinct"),
    precedence=SHORTEST_DESCRIPTION,
)
ISSUER = Dimension(
    "issuer",
    TableSpec("dim_issuer", schemas.DIM_ISSUER),
    natural_key=("issuer_code", "issuer_precinct"),
    precedence=LATEST_TICKET,
    fixed=("issuing_agency",),
)
TIME = TimeDimension(
    "time",
    TableSpec(
        "dim_time",
        schemas.DIM_TIME,
        file_format="orc",
        partition_by=("year",),
        small=True,
    ),
    natural_key=("event_time",),
)

# Dimensions whose keys and attributes come directly from ticket columns.
TICKET_DIMENSIONS = (VEHICLE, VIOLATION, ISSUER)
DIMENSIONS = (*TICKET_DIMENSIONS, TIME)
KEY_COLUMNS = tuple(
    name for dimension in TICKET_DIMENSIONS for name in dimension.natural_key
)
