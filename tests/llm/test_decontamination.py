import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbstar.llm import decontamination, queries
from curbstar.llm.alignment import longest_common_subsequence
from curbstar.llm.decontamination import LeakRules
from curbstar.llm.passages import (
    PassageIndex,
    Passages,
    tokenise_words,
    hashes_to_term_ids,
)
from curbstar.llm.svd import right_singular_vectors
from tests.llm.support import (
    documents,
    prose,
    sample_folder,
    sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import to_multiset, create_dataframe

ITEMS_SCHEMA = "item_id bigint, text string, answer string"


def embed_in_prose(seed, passage):
    return f"{prose(seed, 100 + seed % 16)} {passage} {prose(seed + 5000, 100)}"


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abcd", max_size=20), st.text("abce", max_size=30))
def test_longest_common_subsequence_is_valid_and_optimal(pattern, text):
    lengths = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_lengths, lengths = lengths, [0]
        for pos, text_char in enumerate(text):
            lengths.append(
                prev_lengths[pos] + 1
                if pattern_char == text_char
                else max(prev_lengths[pos + 1], lengths[-1])
            )
    pairs = longest_common_subsequence(pattern, text)
    assert len(pairs) == lengths[-1]
    assert all(pattern[i] == text[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(pairs)
    )


def test_randomised_svd_matches_exact_top_components(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.standard_normal((300, 60))
        * 0.7 ** np.arange(60)
        * (rng.random((300, 60)) < 0.3)
    )
    rows = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in matrix]
    sparse_df = create_dataframe(
        spark, rows, "columns array<int>, values array<double>"
    ).repartition(4)
    values, vectors = right_singular_vectors(sparse_df, 60, 5)
    exact_svd = np.linalg.svd(matrix)
    assert values == pytest.approx(exact_svd.S[:5])
    assert np.abs(np.diag(exact_svd.Vh[:5] @ vectors)) == pytest.approx(1)


def test_latent_search_has_high_recall_against_brute_force(spark):
    items = [words(seed, 40) for seed in range(400)]
    rng = random.Random(0)
    perturbed_items = [
        " ".join(word if rng.random() > n % 6 / 10 else "other" for word in items[n])
        for n in range(200)
    ]
    texts = [
        embed_in_prose(1000 + seed, passage)
        for seed, passage in enumerate(perturbed_items)
    ]
    idf = decontamination.compute_idf(documents(spark, enumerate(texts)))
    item_tokens = tokenise_words(pa.array(map(" ".join, items)))
    terms = np.unique(hashes_to_term_ids(item_tokens.hashes))
    sections_df = create_dataframe(
        spark,
        [(item_tokens.of(n).view(np.int64).tolist(),) for n in range(400)],
        "words array<bigint>",
    )
    latent_space = decontamination.fit_latent_space(
        sections_df, terms, idf, LeakRules.dimensions
    )
    indexed_passages = Passages.of(item_tokens)
    query_passages = Passages.of(tokenise_words(pa.array(texts)))

    def to_dense_matrix(passages):
        passage_terms, weights, _ = passages.unit_vectors(idf)
        row_idx, col_idx = np.nonzero(np.isin(passage_terms, terms) & (weights > 0))
        matrix = np.zeros((len(passage_terms), len(terms)), np.float32)
        matrix[row_idx, np.searchsorted(terms, passage_terms[row_idx, col_idx])] = (
            weights[row_idx, col_idx]
        )
        return matrix

    cosines = to_dense_matrix(query_passages) @ to_dense_matrix(indexed_passages).T
    matches = PassageIndex(latent_space, indexed_passages).search(
        query_passages, LeakRules.min_cosine
    )
    assert latent_space.vectors.shape[1] < len(indexed_passages.text) / 6
    assert all(
        cosine == pytest.approx(cosines[query_idx, match_idx], abs=1e-5)
        for query_idx, match_idx, cosine in matches
    )
    assert len(matches) >= 0.9 * np.count_nonzero(cosines >= LeakRules.min_cosine)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark):
    def normalise(text):
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    items = {row["item_id"]: normalise(row["text"]) for row in sample_rows("benchmark")}
    texts = {row["doc_id"]: normalise(row["text"]) for row in sample_rows("documents")}
    expected = {
        doc_id: [item_id for item_id in sorted(items) if items[item_id] in text]
        for doc_id, text in texts.items()
    }
    result_rows = queries.benchmark_contamination(spark, sample_folder()).collect()
    assert {row.doc_id: row.item_ids for row in result_rows} == expected
    assert all(row.contaminated == bool(row.item_ids) for row in result_rows)
    assert any(expected.values())


def test_find_leaks_detects_paraphrases_and_ignores_incidental_overlap(spark):
    item_words = [f"term{i}" for i in range(40)]
    weak_match = " ".join(
        word if i % 20 < 9 else f"other{i}" for i, word in enumerate(item_words)
    )
    passages = {
        "shouted": ", ".join(item_words).upper(),
        "reworded": " ".join(
            word if i % 4 else "some other" for i, word in enumerate(item_words)
        ),
        "quoted in part": " ".join(item_words[:16]),
        "loose with the answer": f"{weak_match} the answer is Blue Whale",
        "amid one repeated word": f"{'spam ' * 50}{' '.join(item_words)}{' spam' * 50}",
        "loose": weak_match,
        "same words in another order": " ".join(reversed(item_words)),
        "a few words": " ".join(item_words[:6]),
        "the answer alone": "blue whale",
    }
    docs_df = documents(
        spark,
        [
            (doc_id, embed_in_prose(doc_id, text))
            for doc_id, text in enumerate(passages.values())
        ],
    )
    leaks = decontamination.find_leaks(
        docs_df,
        create_dataframe(
            spark, [(1, " ".join(item_words), "blue whale")], ITEMS_SCHEMA
        ),
    ).collect()
    assert [
        list(passages)[doc_id] for doc_id in sorted(row.doc_id for row in leaks)
    ] == list(passages)[:5]
    assert [
        (row.first_word, row.last_word, row.coverage)
        for row in leaks
        if row.doc_id == 0
    ] == [(100, 139, 1.0)]


def test_mark_contaminated_handles_edge_cases_and_multi_block_benchmark(spark):
    item = prose(1, 30)
    long_item = prose(2, 900)
    cjk_item = "".join(chr(0x4E00 + i) for i in range(30))
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, prose(3, 30)),
        (4, None),
        (5, "?"),
        (6, long_item),
        (7, cjk_item),
    ]
    benchmark_df = with_clashing_columns(
        create_dataframe(spark, items, "item_id bigint, text string")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (None, f"{prose(9, 300_000)} {item}"),
        (4, prose(3, 30)),
    ]
    rows += [(5, long_item[-2500:]), (6, f"「{cjk_item}」。"), (7, prose(8, 80))]
    result_df = decontamination.mark_contaminated(
        with_clashing_columns(documents(spark, rows)),
        benchmark_df,
        LeakRules(block_words=600),
    )
    assert Counter(
        (row.doc_id, row.contaminated, *row.item_ids) for row in result_df.collect()
    ) == Counter(
        [
            (1, False),
            (2, False),
            (3, True, 1, 2),
            (3, True, 1, 2),
            (None, True, 1, 2),
            (4, True),
        ]
        + [(5, True, 6), (6, True, 7), (7, False)]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "some item", None)]), ([(1, "some text")], [])]
)
def test_drop_contaminated_is_noop_for_empty_corpus_or_benchmark(spark, rows, items):
    assert to_multiset(
        decontamination.drop_contaminated(
            documents(spark, rows), create_dataframe(spark, items, ITEMS_SCHEMA)
        )
    ) == Counter(rows)
