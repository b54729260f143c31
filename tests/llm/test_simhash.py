import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from curbstar.llm import queries, simhash
from tests.llm.support import (
    documents,
    prose,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, create_dataframe, simulate_executor_loss


def reference_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    components = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and components[
            a
        ] != components[b]:
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return components


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "one\tTWO", "É é\x1cx \xa0 y z", "a b c d", "a b c " * 12_000],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text) % 2**64 == reference_fingerprint(text)


def test_groups_match_brute_force_comparison(spark):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in sample_rows("documents")
    }
    expected = reference_components(fingerprints)
    groups_df = queries.simhash_groups(spark, sample_folder())
    simulate_executor_loss(spark)
    assert to_multiset(groups_df) == Counter(
        (doc_id, f"{value:016x}", expected[doc_id])
        for doc_id, value in fingerprints.items()
    )


def test_near_duplicates_are_grouped_transitively(spark):
    texts = {doc_id: prose(0, 3000 + doc_id) for doc_id in range(0, 200, 2)}
    fingerprints = {
        doc_id: simhash.fingerprint(text) % 2**64 for doc_id, text in texts.items()
    }
    expected = reference_components(fingerprints)
    groups_df = simhash.near_duplicate_groups(documents(spark, texts.items()))
    assert dict(groups_df.select("doc_id", "component_id").collect()) == expected
    assert (
        max(
            (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count()
            for doc_id, component_id in expected.items()
        )
        > 2
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(2, 512), (2, 16), (3, 32), (0, 4)]
)
def test_oversized_buckets_are_split_without_losing_pairs(
    spark, home, max_distance, bucket_size
):
    rng = random.Random(max_distance)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(700)
    ]
    fingerprints = sorted(
        {(0x9234_5678_9ABC_DEF0 ^ mask) - 2**63 for mask in flip_masks}
    )
    fingerprints_df = create_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    assert (
        set(
            to_multiset(
                simhash.find_near_duplicate_pairs(
                    fingerprints_df, home, max_distance, bucket_size
                )
            )
        )
        == expected
    )


EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (4, " \n"),
    (8, "a b c"),
    (8, "a b c"),
    (None, "A B C"),
    (None, "x y"),
    (None, "x y"),
]
EDGE_CASE_ROWS += [(6, "p q r"), (6, "P Q R"), (9, prose(1, 200_000))]


def test_assigns_groups_to_edge_case_rows(spark):
    groups_df = simhash.near_duplicate_groups(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (5, 3),
        (3, 3),
        (4, 3),
        (8, 8),
        (8, 8),
        (None, 8),
        (None, None),
        (None, None),
        (6, 6),
        (6, 6),
        (9, 9),
    ]
    assert to_multiset(groups_df, "doc_id", "component_id") == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        [(3,), (6,), (8,), (9,), (None,)]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
