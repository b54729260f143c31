"""Near-duplicate detection using SimHash with pigeonhole blocking (Manku, Jain and Das Sarma, WWW 2007).

Fingerprints are split into k + 3 blocks, so any two within Hamming distance k share at least three blocks. Joining
on every combination of three blocks therefore finds all such pairs. With k = 2 a join key has about 38 bits,
which keeps random collisions rare among tens of billions of documents. Fingerprints are deduplicated before the
join, and buckets still skewed by near duplicates are split recursively on the bits not yet in their join key.
"""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from curbstar.llm.corpus import DOC_KEY, document_key, join_by_key, anti_join_by_key
from curbstar.llm.tasks import vectorize_text_function, make_text_udf
from curbstar.operators.components import connected_components
from curbstar.operators.joins import lookup_join
from curbstar.storage.locations import Location
from curbstar.storage.scratch import materialize, temporary_folder

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_SIZE = 512

_SHARED_BLOCKS = 3
_HASHES_PER_BATCH = 1 << 15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash (bitwise majority of the shingle hashes), or 0 if there are no words.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text shorter than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with a null id can connect others
    but never supply the ``component_id``, which is null if all ids in the component are. Duplicate rows are kept.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, with its columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by content hash.
    """
    is_canonical = (col("first.doc_rank") == col("doc_rank")) & (
        col("first.text_hash") == col("text_hash")
    )
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(*DOC_KEY, is_canonical.alias("stays"))
        .count()
    )
    affected_keys = materialize(key_counts.filter("NOT stays OR count > 1"))
    tied_keys = affected_keys.filter("stays")
    if tied_keys.isEmpty():
        return anti_join_by_key(docs, affected_keys)
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return anti_join_by_key(docs, affected_keys).union(
        join_by_key(docs, tied_keys, "left_semi")
        .groupBy(DOC_KEY)
        .agg(canonical_row)
        .select("row.*")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    scratch: Location,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs ``a < b`` of the distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Pairs may be duplicated. ``bucket_size`` caps the rows per join bucket; it affects the plan, not the pairs found.
    """
    # A bucket above this size has at least one unmasked bit per block, so every split makes it smaller.
    bucket_size = max(bucket_size, 2 ** (max_distance + _SHARED_BLOCKS - 1))
    pending = fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask"))
    masks = [0]
    pair_dfs = []
    while masks:
        entries = _split_buckets(pending, masks, max_distance)
        bucket_counts = entries.groupBy("mask", "bits").count()
        oversized = materialize(
            bucket_counts.filter(col("count") > bucket_size).drop("count"), scratch
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if masks:
            pending = materialize(
                lookup_join(
                    entries, oversized, ["mask", "bits"], "left_semi"
                ).distinct(),
                scratch,
            )
            entries = lookup_join(entries, oversized, ["mask", "bits"], "left_anti")
        left, right = (entries.withColumnRenamed("fingerprint", side) for side in "ab")
        pairs = left.join(right, ["mask", "bits"]).filter(
            f"a < b AND bit_count(a ^ b) <= {max_distance:d}"
        )
        pair_dfs.append(pairs.select("a", "b"))
    return reduce(DataFrame.union, pair_dfs)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``doc_id``, ``fingerprint`` and ``first`` (its group's canonical key and id)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    spark = docs.sparkSession
    fingerprints = materialize(
        docs.select(
            *document_key(), "doc_id", _fingerprint_column(spark, shingle_words)
        )
    )
    doc_ref = struct(*DOC_KEY, "doc_id")
    with temporary_folder(spark) as scratch:
        deduplicated = fingerprints.groupBy("fingerprint").agg(
            F.min(doc_ref).alias("first"), count("*").alias("copies")
        )
        deduplicated = materialize(deduplicated, scratch)
        components = connected_components(
            find_near_duplicate_pairs(deduplicated, scratch, max_distance), scratch
        )
        with_components = deduplicated.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        duplicates = with_components.filter("component IS NOT NULL OR copies > 1")
        duplicates = materialize(
            duplicates.withColumn("component", coalesce("component", "fingerprint")),
            scratch,
        )
        canonical_docs = materialize(
            duplicates.groupBy("component").agg(F.min("first").alias("first")), scratch
        )
        labels = materialize(
            lookup_join(
                duplicates.select("fingerprint", "component"),
                canonical_docs,
                ["component"],
            )
        )
    return lookup_join(fingerprints, labels, ["fingerprint"], "left").withColumn(
        "first", coalesce("first", doc_ref)
    )


def _fingerprint_column(spark: SparkSession, shingle_words: int) -> Column:
    fingerprint_fn = partial(fingerprint, shingle_words=shingle_words)
    return make_text_udf(
        spark, lambda: vectorize_text_function(fingerprint_fn), "bigint"
    )("text").alias("fingerprint")


def _split_buckets(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Explode each entry into one row per refined mask, with the masked fingerprint in ``bits``."""
    refined_masks = (
        when(col("mask") == mask, lit(_refine_mask(mask, max_distance)))
        for mask in masks
    )
    exploded = entries.select(
        "fingerprint", explode(coalesce(*refined_masks)).alias("mask")
    )
    return exploded.withColumn("bits", expr("fingerprint & mask"))


def _refine_mask(mask: int, max_distance: int) -> np.ndarray:
    """Return extensions of ``mask`` such that near duplicates matching under it also match under at least one."""
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    num_blocks = max_distance + _SHARED_BLOCKS
    blocks = [sum(unmasked_bits[offset::num_blocks]) for offset in range(num_blocks)]
    refined_masks = [
        (mask | sum(key_blocks)) % 2**64
        for key_blocks in combinations(blocks, _SHARED_BLOCKS)
    ]
    return np.array(refined_masks, np.uint64).view(np.int64)
