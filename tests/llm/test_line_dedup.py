import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbstar.llm import line_dedup, line_sets, queries
from tests.llm.support import (
    documents,
    prose,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)
from tests.support import simulate_executor_loss


def is_similar(a, b, threshold):
    overlap = len(a & b)
    return (
        overlap * threshold.denominator
        >= (len(a) + len(b) - overlap) * threshold.numerator
    )


def reference_line_dedup(rows, threshold=Fraction(4, 5)):
    """Deduplicate lines by comparing each with all earlier lines that pass the Jaccard length filter."""
    seen_by_size, cleaned_texts = {}, {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            tokens = frozenset(line.encode().lower().split())
            sizes = (
                range(int(len(tokens) * threshold), int(len(tokens) / threshold) + 1)
                if tokens
                else ()
            )
            candidates = (
                candidate for size in sizes for candidate in seen_by_size.get(size, ())
            )
            if not any(
                is_similar(tokens, candidate, threshold) for candidate in candidates
            ):
                retained_lines.append(line)
            seen_by_size.setdefault(len(tokens), set()).add(tokens)
        cleaned_texts[doc_id] = "\n".join(retained_lines)
    return cleaned_texts


def collect_cleaned_texts(df):
    return dict(df.select("doc_id", "text").collect())


def test_sample_dedup_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    result_df = queries.deduplicated_lines(spark, sample_folder())
    simulate_executor_loss(spark)
    assert collect_cleaned_texts(result_df) == reference_line_dedup(rows) != dict(rows)


@pytest.mark.parametrize(("threshold", "leaders"), [(0.8, (2, 64)), (0.6, (1,))])
def test_finds_all_matches_in_large_near_duplicate_cluster(
    spark, configure, monkeypatch, threshold, leaders
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(line_dedup, "LEADERS", leaders)
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(22)]
    rows = [
        (
            doc_id,
            "\n".join(
                " ".join(rng.sample(vocabulary, rng.randint(5, 16))) for _ in range(3)
            ),
        )
        for doc_id in range(400)
    ]
    result_df = line_dedup.remove_repeated_lines(
        documents(spark, rows).repartition(3), threshold
    )
    assert collect_cleaned_texts(result_df) == reference_line_dedup(
        rows, Fraction(str(threshold))
    )


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.frozensets(st.sampled_from("abcdefghijkl"), min_size=1),
        min_size=1,
        max_size=60,
        unique=True,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
    st.sampled_from([1, 1024]),
)
def test_similar_sets_share_a_prefix_token_after_filtering(
    token_sets, threshold, max_partners
):
    hashed_lines = line_sets.build_line_sets(
        pa.array([" ".join(tokens) for tokens in token_sets])
    )
    slots = line_sets.pack_by_slot(
        line_sets.build_prefix_postings(hashed_lines, threshold), 3
    )["postings"].to_pylist()
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(line_sets, "_MAX_PARTNERS", max_partners)
        slot_postings = (np.frombuffer(slot, line_sets.POSTING) for slot in slots)
        candidates = np.concatenate(
            [
                line_sets.filter_candidate_postings(postings, threshold)
                for postings in slot_postings
            ]
        )
    prefix_tokens = {
        tokens: set(candidates["token"][candidates["line"] == digest])
        for tokens, digest in zip(token_sets, hashed_lines.digests())
    }
    assert all(
        prefix_tokens[a] & prefix_tokens[b]
        for a, b in combinations(token_sets, 2)
        if is_similar(a, b, threshold)
    )


def test_candidate_filters_prune_unrelated_lines():
    hashed_lines = line_sets.build_line_sets(
        pa.array([prose(seed, 40) for seed in range(300)])
    )
    assert not len(
        line_sets.filter_candidate_postings(
            line_sets.build_prefix_postings(hashed_lines, Fraction(4, 5)),
            Fraction(4, 5),
        )
    )


def test_remove_repeated_lines_handles_edge_cases(spark):
    long_line = prose(1, 60_000)
    rows = [
        (1, "a b c d e\n\n \nA  b c d"),
        (1, "a b c d e\n\n \nA  b c d"),
        (2, "a b c\n\na b c d f"),
        (None, "a b c\nown"),
        (3, None),
        (4, ""),
        (5, long_line),
        (6, f"{long_line} more\nlast"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = line_dedup.remove_repeated_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    assert Counter(
        (row.doc_id, row.text, *row.removed_lines) for row in result_df.collect()
    ) == Counter(
        [
            (1, "a b c d e\n\n ", 3),
            (1, "a b c d e\n\n ", 3),
            (2, "a b c\n", 2),
            (None, "own", 0),
            (3, None),
            (4, ""),
            (5, long_line),
            (6, "last", 0),
        ]
    )


def test_drops_only_documents_emptied_by_dedup(spark):
    docs_df = documents(
        spark,
        [(1, "a b"), (2, "b a\n"), (3, " "), (4, None), (5, "tie\nx"), (5, "tie\ny")],
    )
    retained_rows = line_dedup.drop_repeated_lines(docs_df).collect()
    assert Counter(row.doc_id for row in retained_rows) == Counter([1, 3, 4, 5, 5])
    assert sum("tie" in row.text for row in retained_rows if row.doc_id == 5) == 1


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_empty_or_blank_corpus_is_unchanged(spark, rows):
    assert collect_cleaned_texts(
        line_dedup.remove_repeated_lines(documents(spark, rows))
    ) == dict(rows)
