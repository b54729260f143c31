"""Conform a DataFrame to a table's schema by column name, so schema drift cannot put values in the wrong column."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import (
    DecimalType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

_EXACT_NUMBER = DecimalType(38, 18)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` with exactly the columns and types of ``schema``.

    Names are matched case-insensitively, missing columns become null and extra columns are dropped. A value that
    cannot be safely cast to its target type fails the job, whether or not the session is in ANSI mode.
    """
    fields_by_name = defaultdict(list)
    for field in df.schema:
        fields_by_name[field.name.lower()].append(field)
    return df.select(
        [
            _resolve_column(fields_by_name[target.name.lower()], target)
            for target in schema
        ]
    )


def _resolve_column(sources: list[StructField], target: StructField) -> Column:
    if not sources:
        return lit(None).cast(target.dataType).alias(target.name)
    if len(sources) > 1:
        raise ValueError(
            f"columns {[source.name for source in sources]} all match {target.name}"
        )
    (source,) = sources
    if source.dataType != target.dataType:
        return _checked_cast(source, target).alias(target.name)
    return (
        col(source.name)
        if source.name == target.name
        else col(source.name).alias(target.name)
    )


def _checked_cast(source: StructField, target: StructField) -> Column:
    value = col(source.name)
    cast_value = value.try_cast(target.dataType)
    is_valid = cast_value.isNotNull()
    may_lose_precision = isinstance(target.dataType, DecimalType) or (
        isinstance(target.dataType, IntegralType)
        and isinstance(source.dataType, FractionalType)
    )
    if may_lose_precision:
        is_valid &= cast_value.try_cast(_EXACT_NUMBER).eqNullSafe(
            value.try_cast(_EXACT_NUMBER)
        )
    error_prefix = (
        f"value does not fit column {target.name} ({target.dataType.simpleString()}): "
    )
    cast_error = raise_error(concat(lit(error_prefix), value.cast("string")))
    return when(value.isNull() | is_valid, cast_value).otherwise(cast_error)
