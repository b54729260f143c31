"""Parse ticket CSV files whose header spelling and column order vary by file.

Input lines have the columns ``line_id, file_name, line_no, line``. Line 1 of each file is the header and
every other non-empty line is a record. Each record depends only on its file's header, so records are parsed
within their input partitions regardless of file size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from curbstar.functions.evaluation import evaluate_once
from curbstar.functions.measures import or_zero
from curbstar.functions.text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    clean_header,
    csv_fields,
    parse_strict_integer,
)
from curbstar.operators.joins import lookup_join
from curbstar.schemas import BIGINT, TEXT, TICKET_COLUMNS, TICKETS, schema_of
from curbstar.sources.text_files import (
    get_first_lines,
    is_archive,
    read_lines,
    scan_lines,
    with_line_numbers,
)
from curbstar.storage.locations import Location
from curbstar.storage.scratch import materialize
from curbstar.storage.tables import TableSpec

CSV_REJECTS = TableSpec(
    "csv_rejects",
    schema_of(
        line_id=BIGINT,
        file_name=TEXT,
        line_no=BIGINT,
        reason=TEXT,
        bad_column=TEXT,
        line=TEXT,
    ),
)

_INTEGER_COLUMNS = [field.name for field in TICKETS if field.dataType != TEXT]
# Ordered from narrowest to widest.
_WIDENING_TYPES = ["int", "bigint", "double", "string"]
_INT_RANGE = (-(2**31), 2**31 - 1)


def _select_headers(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no = 1").select("file_name", col("line").alias("header"))


def _select_records(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no != 1 AND line != ''")


def parse_header_fields(lines: DataFrame) -> DataFrame:
    """Return each header field with its 1-based position, normalized name and whether it is in the ticket schema."""
    fields = _select_headers(lines).select(
        "file_name", posexplode(csv_fields(col("header"))).alias("position", "raw_name")
    )
    clean_name = clean_header(col("raw_name"))
    return fields.select(
        "file_name",
        (col("position") + 1).alias("field_no"),
        "raw_name",
        clean_name.alias("clean_name"),
        clean_name.isin(*TICKET_COLUMNS).alias("is_known"),
    )


def _get_column_positions(headers: DataFrame) -> DataFrame:
    """Return each file's field count and the 0-based position of each ticket column (-1 if missing)."""
    parsed_headers = headers.withColumn(
        "names", transform(csv_fields(col("header")), clean_header)
    )
    positions = transform(
        lit(list(TICKET_COLUMNS)), lambda name: array_position("names", name) - 1
    )
    return parsed_headers.select(
        "file_name",
        size("names").alias("width"),
        positions.cast("array<int>").alias("positions"),
    )


def _typed_column_exprs() -> list[str]:
    """Build SQL for the typed ticket columns in ``fields``, plus ``written``, which flags non-empty integer fields."""
    field_exprs = {
        name: f"get(fields, get(positions, {index}))"
        for index, name in enumerate(TICKET_COLUMNS)
    }

    def build_typed_expr(name: str) -> str:
        field_expr = field_exprs[name]
        sql_type = TICKETS[name].dataType.simpleString()
        if name in _INTEGER_COLUMNS:
            return f"if({field_expr} RLIKE r'{INTEGER_PATTERN}', try_cast({field_expr} AS {sql_type}), NULL) AS {name}"
        return f"if({field_expr} != '', {field_expr}, NULL) AS {name}"

    # The lambda also excludes this projection from whole-stage codegen, where it is too large for the JVM to compile.
    int_fields = ", ".join(field_exprs[name] for name in _INTEGER_COLUMNS)
    return [
        *map(build_typed_expr, TICKET_COLUMNS),
        f"transform(array({int_fields}), text -> text != '') AS written",
    ]


def parse_records(lines: DataFrame, scratch: Location | None = None) -> DataFrame:
    """Parse each record into the 43 typed ticket columns and a rejection ``reason`` (null for valid records).

    Empty fields and missing columns become null, and values are not trimmed. The reason is the first failed check
    among ``no_header``, ``field_count``, ``bad_number`` (which also sets ``bad_column``) and ``no_summons``.
    """
    return _parse_lines(_select_records(lines), _select_headers(lines), scratch)


def parse_files(path: str, scratch: Location) -> tuple[DataFrame, DataFrame]:
    """Parse CSV files, or an archive of their lines, into valid tickets and malformed records.

    The text is parsed during the scan and materialized once as Parquet, so downstream jobs read only the
    columns they need. Only malformed records retain their raw text and get a line number.
    """
    if is_archive(path):
        parsed = parse_records(read_lines(scratch.spark, path), scratch)
    else:
        lines = scan_lines(scratch.spark, path)
        parsed = _parse_lines(
            lines, get_first_lines(lines).withColumnRenamed("line", "header"), scratch
        )
    materialized = materialize(
        parsed.withColumn("line", when(isnotnull("reason"), col("line"))), scratch
    )
    malformed = materialized.filter("reason IS NOT NULL")
    if not is_archive(path):
        # Headers and empty lines always fail validation, so filter them out of the malformed records here.
        malformed = _select_records(with_line_numbers(malformed, materialized, scratch))
    return get_valid_records(materialized).drop(
        "line_id", "file_name"
    ), get_malformed_records(malformed)


def _parse_lines(
    lines: DataFrame, headers: DataFrame, scratch: Location | None
) -> DataFrame:
    records = lookup_join(
        lines,
        materialize(_get_column_positions(headers), scratch),
        ["file_name"],
        "left",
    )
    tokenized = records.withColumn("fields", csv_fields(col("line")))
    typed = tokenized.selectExpr(
        *lines.columns, "width = size(fields) AS fits_header", *_typed_column_exprs()
    )
    bad_column_cases = " ".join(
        f"WHEN written[{index}] AND {name} IS NULL THEN '{name}'"
        for index, name in enumerate(_INTEGER_COLUMNS)
    )
    reason = (
        when(isnull("fits_header"), "no_header")
        .when(~col("fits_header"), "field_count")
        .when(isnotnull("bad_column"), "bad_number")
        .when(isnull("summons_number"), "no_summons")
    )
    validated = typed.withColumn(
        "bad_column", expr(f"if(fits_header, CASE {bad_column_cases} END, NULL)")
    )
    return validated.withColumn("reason", evaluate_once(reason)).drop(
        "fits_header", "written"
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid tickets with their source line ID and file name."""
    return parsed.filter("reason IS NULL").selectExpr(
        "line_id", "file_name", *TICKET_COLUMNS
    )


def get_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the malformed records with their source position, rejection reason and raw text."""
    return parsed.filter("reason IS NOT NULL").select(*CSV_REJECTS.schema.names)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count the non-empty values and infer the narrowest compatible type for each file and header field.

    Records with the wrong field count and repeated headers carry no type information and are skipped.
    """
    headers = _select_headers(lines).withColumn(
        "width", size(csv_fields(col("header")))
    )
    records = lookup_join(
        _select_records(lines), materialize(headers), ["file_name"]
    ).filter("line != header")
    values = (
        records.withColumn("fields", evaluate_once(csv_fields(col("line"))))
        .filter("size(fields) = width")
        .select("file_name", posexplode("fields").alias("position", "value"))
        .filter("value != ''")
        .withColumn("integer", parse_strict_integer(col("value"), BIGINT))
    )
    type_rank = (
        when(col("integer").between(*_INT_RANGE), _WIDENING_TYPES.index("int"))
        .when(isnotnull("integer"), _WIDENING_TYPES.index("bigint"))
        .when(col("value").rlike(NUMBER_PATTERN), _WIDENING_TYPES.index("double"))
        .otherwise(_WIDENING_TYPES.index("string"))
    )
    field_stats = values.groupBy(
        "file_name", (col("position") + 1).alias("field_no")
    ).agg(
        count("*").alias("filled"),
        lit(_WIDENING_TYPES)[F.max(type_rank)].alias("inferred_type"),
    )
    return (
        parse_header_fields(lines)
        .join(field_stats, ["file_name", "field_no"], "left")
        .select(
            "file_name",
            "field_no",
            "clean_name",
            or_zero("filled").alias("filled"),
            coalesce("inferred_type", lit("string")).alias("inferred_type"),
        )
    )
