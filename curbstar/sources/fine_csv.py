"""Parser for price lists: small CSV files with a header, then one violation code and amount per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    max_by,
    posexplode,
    regexp_extract,
    split,
)

from curbstar.schemas import AMOUNT, BIGINT

_LINE_END_PATTERN = r"\r\n|\r|\n"
_RECORD_PATTERN = r"\A *([0-9]{1,18}) *, *([0-9]{1,8}(?:\.[0-9]{1,2})?) *\z"


def parse_price_lists(files: DataFrame) -> DataFrame:
    """Return the fine amount and record count for each file and code.

    If a code is duplicated within a file, its last record is used. Malformed lines are skipped.
    """
    lines = files.select(
        "file_name",
        posexplode(split("content", _LINE_END_PATTERN)).alias("position", "line"),
    )
    records = lines.filter((col("position") > 0) & col("line").rlike(_RECORD_PATTERN))
    code = regexp_extract("line", _RECORD_PATTERN, 1).try_cast(BIGINT)
    amount = regexp_extract("line", _RECORD_PATTERN, 2).try_cast(AMOUNT)
    return records.groupBy("file_name", code.alias("code")).agg(
        max_by(amount, "position").alias("fine_amount"), count("*").alias("records")
    )


def get_latest_price_list(files: DataFrame) -> DataFrame:
    """Return the codes and fine amounts from the file whose name sorts last."""
    latest_file = files.orderBy(desc("file_name")).limit(1)
    return parse_price_lists(latest_file).select("code", "fine_amount")
