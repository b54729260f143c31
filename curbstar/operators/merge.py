"""Strategies for merging source rows into a target table. Both sides are unique by key, so there is no key skew."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from curbstar.operators.bloom import KeyBloomFilter
from curbstar.storage.scratch import cached


@contextmanager
def split_by_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the target rows that may match a batch key and the remaining rows, without shuffling either.

    Only the possible matches need to be merged, so the merge's shuffle scales with the batch, not the table.
    """
    bloom_filter = KeyBloomFilter(batch, keys)
    with cached(bloom_filter.words):
        yield bloom_filter.passing(target), bloom_filter.failing(target)


def _null_safe_join(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``source`` (aliased ``offered``) to ``target`` (aliased ``stored``) using null-safe equality.

    Each side gets a ``_here`` marker column, which is null where that side has no matching row.
    """
    condition = expr(" AND ".join(f"offered.{key} <=> stored.{key}" for key in keys))
    left, right = (side.withColumn("_here", lit(True)) for side in (source, target))
    return left.alias("offered").join(right.alias("stored"), condition, how)


def _change_condition(columns: Sequence[str]) -> str:
    """Build a SQL predicate over the joined rows that is true if the source row is new or differs in ``columns``."""
    is_unchanged = " AND ".join(
        f"stored.{name} <=> offered.{name}" for name in [*columns, "_here"]
    )
    return f"(offered._here IS NOT NULL AND NOT ({is_unchanged}))"


def find_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return _null_safe_join(target, source, keys, "left_anti").drop("_here")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    keep: Collection[str] = (),
    flag: str | None = None,
) -> DataFrame:
    """Update matching target rows from the source and insert new ones. Unmatched target rows are unchanged.

    Source nulls overwrite target values. Columns in ``keep`` are set on insert and never updated.
    Columns missing from the source, such as a surrogate key, keep their target values and are null in new rows.
    ``flag`` names an extra column that marks inserted and changed rows.
    """
    source_columns = source.columns

    def build_merge_expr(name: str) -> str:
        if name not in source_columns:
            return f"stored.{name}"
        preferred, fallback = (
            ("stored", "offered") if name in keep else ("offered", "stored")
        )
        return f"if({preferred}._here, {preferred}.{name}, {fallback}.{name}) AS {name}"

    flag_exprs = (
        [
            f"{_change_condition([name for name in source_columns if name not in keep])} AS {flag}"
        ]
        if flag
        else []
    )
    return _null_safe_join(target, source, keys, "full").selectExpr(
        *map(build_merge_expr, target.columns), *flag_exprs
    )


def merge_snapshot(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    keep: Collection[str] = (),
) -> DataFrame:
    """Return only the source rows, with ``was_known`` marking those whose key is in the target.

    Matched rows take the columns in ``keep`` from the target. A key containing a null never matches.
    """
    existing = target.select(
        *keys,
        lit(True).alias("was_known"),
        *(col(name).alias(f"_{name}") for name in keep),
    )
    preserved_columns = {
        name: when(col("was_known"), col(f"_{name}")).otherwise(col(name))
        for name in keep
    }
    joined = source.join(existing, list(keys), "left").fillna({"was_known": False})
    return joined.withColumns(preserved_columns).select(*source.columns, "was_known")


def merge_scd2(
    history: DataFrame, source: DataFrame, keys: Sequence[str], batch_no: int
) -> DataFrame:
    """Merge one batch into a type 2 slowly changing dimension.

    ``history`` has the source columns plus ``version_no``, ``from_batch`` and ``to_batch``. A source row that
    differs from its key's open version closes that version and opens the next; keys missing from the source stay
    open. Closed versions pass through without a shuffle.
    """
    columns = source.columns
    target_fields, source_fields = (
        ", ".join(f"{side}.{name}" for name in columns)
        for side in ("stored", "offered")
    )
    is_changed = _change_condition(columns)
    old_version = f"struct({target_fields}, version_no, from_batch, if({is_changed}, {batch_no:d}, NULL) AS to_batch)"
    new_version = (
        f"struct({source_fields}, coalesce(version_no, 0) + 1 AS version_no, "
        f"{batch_no:d} AS from_batch, int(NULL) AS to_batch)"
    )
    versions = f"array(if(stored._here, {old_version}, NULL), if({is_changed}, {new_version}, NULL))"
    joined = _null_safe_join(history.filter("to_batch IS NULL"), source, keys, "full")
    merged = joined.selectExpr(f"inline({versions})").filter("version_no IS NOT NULL")
    return history.filter("to_batch IS NOT NULL").unionByName(merged)
