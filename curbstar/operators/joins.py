"""Many-to-one joins that handle large lookup tables and heavily skewed join keys."""

import re
from collections.abc import Mapping, Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    grouping_id,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from curbstar.operators.bloom import KeyBloomFilter
from curbstar.session import shuffle_partitions, run_concurrently
from curbstar.storage.locations import Location

ROWS_PER_SALT = 20_000
# Caps the broadcast list of salted keys. Any key beyond the cap has at most 1 row in 10,000 and is joined unsalted.
MAX_SALTED_KEYS = 10_000
# Using many more salt buckets than tasks would only replicate a key's lookup row more often.
_SALTS_PER_TASK = 16
# A key that needs salting still has a couple of hundred rows in a sample of this fraction.
_SAMPLE_FRACTION = 0.01
# Repetitive rows can compress to almost nothing on disk, so assume at least this many bytes per row.
_MIN_ROW_BYTES = 8

_BYTE_SIZE = re.compile(r"(-?[0-9]+)([kmgtp]?)b?")
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a lookup that is unique by ``keys``. Supports inner, left, left_semi and left_anti joins.

    ``lookup`` must be a file-backed table or a subset of one. It is broadcast if its files are within the session's
    broadcast threshold; otherwise this falls back to :func:`salted_join`.
    """
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, key_source, spread_by)


def lookup_joins(
    rows: DataFrame,
    lookups: Mapping[tuple[str, ...], DataFrame],
    how: str,
    key_source: DataFrame,
    spread_by: Sequence[str] = (),
    distinct_within: Sequence[str] = (),
    sparse: bool = False,
) -> DataFrame:
    """Apply a :func:`lookup_join` per set of join keys, detecting all skewed keys in one pass over ``key_source``.

    To deduplicate the rows, set ``distinct_within`` to an identifier in ``key_source`` that duplicates share.
    The first shuffle join already co-locates duplicates, so they are dropped there. A separate shuffle, with map-side
    deduplication, is only used if there is no shuffle join or one identifier has too many rows for a task.

    Set ``sparse`` when the rows reference a small part of a lookup, to filter out the rest before the shuffle.
    ``key_source`` must then contain every key in ``rows``.
    """
    is_broadcastable = run_concurrently(
        rows.sparkSession, lambda keys: can_broadcast(lookups[keys]), lookups
    )
    shuffle_key_sets = [keys for keys in lookups if not is_broadcastable[keys]]
    dedup_keys = tuple(distinct_within)
    key_sets = [*shuffle_key_sets, dedup_keys] if dedup_keys else shuffle_key_sets
    skewed_keys = (
        _estimate_skewed_keys(key_source, key_sets) if shuffle_key_sets else {}
    )
    dedup_in_join = (
        bool(dedup_keys and shuffle_key_sets) and skewed_keys[dedup_keys].isEmpty()
    )
    if dedup_keys and not dedup_in_join:
        rows = rows.distinct()
    for keys, lookup in lookups.items():
        if is_broadcastable[keys]:
            rows = rows.join(broadcast(lookup), list(keys), how)
        else:
            distinct = dedup_in_join and keys == shuffle_key_sets[0]
            pruned_lookup = (
                prefilter_by_keys(lookup, key_source, keys) if sparse else lookup
            )
            rows = _join_with_salts(
                rows,
                pruned_lookup,
                list(keys),
                how,
                skewed_keys[keys],
                spread_by,
                distinct,
            )
    return rows


def distinct_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the distinct rows of a :func:`lookup_join` whose input may be heavily duplicated.

    Identical rows always get the same salt, so they are deduplicated before a shuffle join.
    """
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how).distinct()
    if set(rows.columns) == set(keys):
        return rows.distinct().join(lookup, list(keys), how)
    return salted_join(rows.distinct(), lookup, keys, how, key_source=rows)


def can_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check that both file size and size estimated from row count are within ``max_bytes`` or the session threshold."""
    spark, files = df.sparkSession, df.inputFiles()
    threshold = _broadcast_threshold(spark) if max_bytes is None else max_bytes
    file_sizes = (Location(spark, unquote(uri)).size() for uri in files)
    if not files or any(
        total_bytes > threshold for total_bytes in accumulate(file_sizes)
    ):
        return False
    # The files are small, so count their rows in a single task to avoid a shuffle.
    return df.coalesce(1).count() * _MIN_ROW_BYTES <= threshold


def find_skewed_keys(
    rows: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
    most: int = MAX_SALTED_KEYS,
) -> DataFrame:
    """Return up to ``most`` keys with too many rows for one task, each with its salt bucket count as ``_salts``."""
    salt_counts = rows.groupBy(*keys).agg(_salt_count(rows.sparkSession, rows_per_salt))
    return salt_counts.filter("_salts > 1").orderBy(desc("_salts"), *keys).limit(most)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that splits each skewed key into salt buckets of about ``rows_per_salt`` rows.

    Only the lookup rows of skewed keys are replicated, once per bucket. Pass ``key_source`` to count key frequencies
    in a DataFrame that is cheaper to read than ``rows``; the counts affect partition balance, never the result.

    The salt is a hash of the row's content, so it is deterministic across task retries. All columns are hashed
    unless ``spread_by`` names a subset, which lets Spark prune the others.
    """
    skewed_keys = find_skewed_keys(
        rows if key_source is None else key_source, keys, rows_per_salt
    )
    return _join_with_salts(rows, lookup, list(keys), how, skewed_keys, spread_by)


def prefilter_by_keys(
    df: DataFrame, key_source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` with a Bloom filter of the keys in ``key_source``, which may keep some false positives.

    Keys of different types hash differently, so ``df`` is returned unfiltered if the key types do not match.
    """
    types_match = df.select(*keys).dtypes == key_source.select(*keys).dtypes
    return KeyBloomFilter(key_source, keys).passing(df) if types_match else df


def _salt_count(spark: SparkSession, rows_per_salt: float) -> Column:
    max_salts = lit(_SALTS_PER_TASK * shuffle_partitions(spark))
    return least(ceil(count("*") / rows_per_salt), max_salts).alias("_salts")


def _estimate_skewed_keys(
    rows: DataFrame, key_sets: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], DataFrame]:
    """Estimate :func:`find_skewed_keys` for several key sets from one sample.

    The result is collected to the driver so that both sides of a join see the same salt counts.
    """
    spark = rows.sparkSession
    columns = sorted(set().union(*key_sets))
    sample = rows.select(columns).sample(_SAMPLE_FRACTION, seed=0)
    salt_counts = sample.groupingSets(
        sorted({tuple(sorted(keys)) for keys in key_sets}), *columns
    ).agg(
        grouping_id().alias("_left_out"),
        _salt_count(spark, ROWS_PER_SALT * _SAMPLE_FRACTION),
    )
    skewed_keys = (
        salt_counts.filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS * len(key_sets))
    )
    collected = spark.createDataFrame(skewed_keys.toArrow(), skewed_keys.schema)

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )

    return {
        keys: collected.filter(col("_left_out") == get_grouping_id(keys)).select(
            *keys, "_salts"
        )
        for keys in key_sets
    }


def _join_with_salts(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    skewed_keys: DataFrame,
    spread_by: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    skewed_keys = broadcast(skewed_keys)
    num_salts = coalesce("_salts", lit(1))
    row_hash = xxhash64(*(spread_by or rows.columns))
    # Null join keys never match, so these rows can go to any partition.
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    salt = (
        when(has_null_key, row_hash)
        .when(num_salts > 1, pmod(row_hash, num_salts))
        .otherwise(0)
    )
    exploded_salts = explode(sequence(lit(0).cast("bigint"), num_salts - 1))

    salted_rows = (
        rows.join(skewed_keys, keys, "left").withColumn("_salt", salt).drop("_salts")
    )
    if distinct:
        salted_rows = salted_rows.repartition(*keys, "_salt").distinct()
    replicated_lookup = (
        lookup.join(skewed_keys, keys, "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = _BYTE_SIZE.fullmatch(setting).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)
