"""CSV and Parquet deliveries. A delivery is a set of ticket files and the price list that applies to them."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from curbstar import schemas
from curbstar.sources.fine_csv import get_latest_price_list
from curbstar.sources.inputs import read_parquet
from curbstar.sources.text_files import read_small_files
from curbstar.sources.ticket_csv import parse_files
from curbstar.storage.locations import Location
from curbstar.storage.scratch import temporary_folder


class DeliveryData(NamedTuple):
    """Typed tickets and fines, plus malformed records for formats that can produce them."""

    tickets: DataFrame
    fines: DataFrame
    malformed: DataFrame | None


@dataclass(frozen=True)
class Delivery(ABC):
    """Base class for reading a delivery from its ticket and price list paths."""

    tickets_path: str
    fines_path: str

    @staticmethod
    @abstractmethod
    def read_prices(spark: SparkSession, path: str) -> DataFrame:
        """Read the price list, with one ``fine_amount`` per ``code``."""

    @abstractmethod
    def _read_tickets(self, scratch: Location) -> tuple[DataFrame, DataFrame | None]:
        """Return the tickets with their declared schema, and any malformed records."""

    @contextmanager
    def opened(self, spark: SparkSession) -> Iterator[DeliveryData]:
        """Yield the delivery's DataFrames, which remain valid until the context exits."""
        fines = self.read_prices(spark, self.fines_path)
        with temporary_folder(spark) as scratch:
            tickets, malformed = self._read_tickets(scratch)
            yield DeliveryData(tickets, fines, malformed)


class ParquetDelivery(Delivery):
    """A delivery of tickets and a price list in Parquet format."""

    @staticmethod
    def read_prices(spark: SparkSession, path: str) -> DataFrame:
        """Read the price list. Raise ``ValueError`` on duplicate codes, which would duplicate tickets in the join."""
        fines = read_parquet(spark, path, schemas.FINES)
        duplicate = (
            fines.groupBy("code")
            .count()
            .filter("code IS NOT NULL AND count > 1")
            .first()
        )
        if duplicate:
            raise ValueError(f"{path} lists code {duplicate.code} more than once")
        return fines

    def _read_tickets(self, scratch: Location) -> tuple[DataFrame, None]:
        return read_parquet(scratch.spark, self.tickets_path, schemas.TICKETS), None


class CsvDelivery(Delivery):
    """A delivery of tickets and price lists in raw CSV format."""

    @staticmethod
    def read_prices(spark: SparkSession, path: str) -> DataFrame:
        """Read the price list from the file whose name sorts last."""
        return get_latest_price_list(read_small_files(spark, path))

    def _read_tickets(self, scratch: Location) -> tuple[DataFrame, DataFrame]:
        return parse_files(self.tickets_path, scratch)
