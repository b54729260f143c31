"""Parsing and normalisation of CSV fields, header names, numeric strings and free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    upper,
    when,
)
from pyspark.sql.types import DataType

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"

# Matches a comma and the following field; group 1 captures the field without its enclosing quotes.
# Possessive quantifiers avoid backtracking and stack overflows on long fields.
_QUOTED_FIELD = r'(?<=,")(?:[^"]++|"")*+(?="?(?:,|\z))'
_UNQUOTED_FIELD = r"(?<=,)[^,]*+"
_CSV_FIELD = rf',"?({_QUOTED_FIELD}|{_UNQUOTED_FIELD})"?'

_HEADER_NOISE = "[?\N{BYTE ORDER MARK}]"
_HEADER_WHITESPACE = " \t\N{NO-BREAK SPACE}"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of untrimmed fields.

    Fields may be double-quoted, with inner quotes escaped by doubling; an unclosed quote runs to the end of the line.
    ``from_csv`` is unsuitable because it requires a fixed schema and does not expose the field count.
    """
    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD), 1)
    unescaped = transform(fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(line.contains('"'), unescaped).otherwise(split(line, ","))


def clean_header(name: Column) -> Column:
    """A header as a column name: ``"Unregistered Vehicle? "`` becomes ``unregistered_vehicle``."""
    trimmed = btrim(regexp_replace(name, _HEADER_NOISE, ""), lit(_HEADER_WHITESPACE))
    underscored = regexp_replace(trimmed, f"[{_HEADER_WHITESPACE}]+", "_")
    return translate(underscored, _ASCII_UPPER, _ASCII_UPPER.lower())


def parse_strict_integer(text: Column, data_type: DataType) -> Column:
    """Parse an optional sign and ASCII digits as an integer. Return null for other input or on overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def tidy(text: Column | str) -> Column:
    """Uppercase and trim text, and collapse repeated spaces. Return null if the result is empty."""
    return nullif(regexp_replace(trim(upper(text)), " {2,}", " "), lit(""))
