"""Detect duplicate wide rows by fingerprint, without shuffling or storing the full rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

FINGERPRINT_COLUMNS = ("_fingerprint_high", "_fingerprint_low")

_BITS_PER_MASK = 63


def with_fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a 128-bit fingerprint of ``columns`` as the two columns named in ``FINGERPRINT_COLUMNS``.

    Spark's hash functions skip nulls, so null bitmasks are hashed along with the values.
    """
    column_groups = [
        columns[start : start + _BITS_PER_MASK]
        for start in range(0, len(columns), _BITS_PER_MASK)
    ]
    null_masks = ", ".join(
        " + ".join(
            f"if(`{name}` IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(group)
        )
        for group in column_groups
    )
    values = ", ".join(f"`{name}`" for name in columns)
    high_col, low_col = FINGERPRINT_COLUMNS
    return df.selectExpr(
        "*",
        f"xxhash64({null_masks}, {values}) AS {high_col}",
        f"xxhash64({values}, {null_masks}) AS {low_col}",
    )


def deduplicate_by_fingerprint(
    df: DataFrame, columns: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Deduplicate rows on the ``within`` columns and the fingerprint of ``columns``.

    Unlike ``distinct``, this lets Spark prune columns before the shuffle: a report that needs three columns of
    a wide row does not shuffle the rest. Include an identifier in ``within`` so that a false match requires both
    the same identifier and a 128-bit hash collision.
    """
    return (
        with_fingerprint(df, columns)
        .dropDuplicates([*within, *FINGERPRINT_COLUMNS])
        .drop(*FINGERPRINT_COLUMNS)
    )
