"""Helpers for building small test inputs and comparing results. All tickets here are synthetic."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbstar import schemas
from curbstar.specs import load_spec_sql, with_shared_relations

INPUT_SCHEMAS = {
    "tickets": schemas.TICKETS,
    "ticket_batches": schemas.TICKET_BATCHES,
    "violation_fines": schemas.FINES,
    "ticket_lines": schemas.TEXT_LINES,
    "fine_files": schemas.TEXT_FILES,
    "fine_payments": schemas.PAYMENTS,
}

DEFAULT_TICKET = {
    "plate_id": "AAA111",
    "plate_type": "PRV",
    "issue_date": "07/04/2022",
    "violation_time": "0930A",
    "violation_code": 1,
    "violation_precinct": 10,
    "issuer_code": 100,
    "issuer_precinct": 10,
}
PRICES = [
    {"code": 1, "fine_amount": Decimal("50.00")},
    {"code": 2, "fine_amount": Decimal("0.00")},
]

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def ticket(summons_number: int, **overrides) -> dict:
    """Build a ticket record from valid defaults and the given field overrides."""
    return {"summons_number": summons_number, **DEFAULT_TICKET, **overrides}


def _arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from mappings or tuples, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(_arrow_table(records, schema), schema)


def tickets(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return create_dataframe(spark, rows, schemas.TICKETS)


def write_parquet(path: Path, rows: Iterable[Mapping], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, schema), path)
    return str(path)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of one column."""
    return sorted(row[0] for row in df.select(column).collect())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle output, as Spark does when the executors holding them are lost."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12)
    return type(left) is type(right) and left == right


@dataclass(frozen=True)
class DataSet:
    """A folder of Parquet input tables that can also be queried with DuckDB."""

    folder: str

    @classmethod
    def create(cls, folder: Path, **tables: Iterable[Mapping]) -> "DataSet":
        """Write all input tables as Parquet, leaving unspecified tables empty."""
        for name, schema in INPUT_SCHEMAS.items():
            write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
        return cls(str(folder))

    def run_sql(self, statement: str) -> tuple[dict[str, str], list[tuple]]:
        """Run the statement in DuckDB and return its schema (with Spark type names) and rows."""
        with duckdb.connect() as connection:
            for name in INPUT_SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            result = connection.sql(statement)
            spark_types = (
                _SPARK_TYPES.get(str(dtype), str(dtype).lower())
                for dtype in result.types
            )
            return (
                dict(zip(result.columns, spark_types, strict=True)),
                result.fetchall(),
            )

    def query(self, statement: str) -> list[tuple]:
        """Run the statement against the input tables and shared relations and return its rows."""
        return self.run_sql(with_shared_relations(statement))[1]

    def spec_rows(self, package: str, name: str) -> list[tuple]:
        return self.run_sql(load_spec_sql(package, name))[1]

    def assert_equals_sql(self, result_df: DataFrame, statement: str) -> None:
        expected_schema, expected = self.run_sql(statement)
        actual = result_df.collect()
        assert result_df.dtypes == list(expected_schema.items())
        assert len(actual) == len(expected)
        for actual_row, expected_row in zip(
            _sort_rows(actual), _sort_rows(expected), strict=True
        ):
            assert all(
                map(_values_equal, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"

    def assert_meets_spec(self, result_df: DataFrame, package: str, name: str) -> None:
        self.assert_equals_sql(result_df, load_spec_sql(package, name))
