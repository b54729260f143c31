import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbstar.llm import quality, queries
from curbstar.llm.text_measures import TextMeasurer, dominant_script, normalized_entropy
from tests.llm.support import (
    documents,
    prose,
    sample_folder,
    sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import to_multiset, create_dataframe, values

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_counts(text):
    tokens = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def measurer(pieces, byte_ranks):
    return TextMeasurer(pieces, byte_ranks)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "a ", "b ", "é\n", "\n", " \r", "#<", "\xa0", "\x1c", "\0"]
        ),
        max_size=40,
    )
)
def test_base_counts_match_reference(measurer, fragments):
    assert measurer("".join(fragments))[:5] == reference_counts("".join(fragments))


def test_fertility_metrics_match_full_text_tokenisation(measurer, pieces, byte_ranks):
    text = "Plain words, and ꙮ runes ᚠᚢ."
    processor = pieces.processor()
    piece_ids = processor.encode(text)
    bpe_ids = byte_ranks.encoder()(f" {text}")
    chars_per_token, fallback_ratio = measurer(text)[6:8]
    assert chars_per_token == pytest.approx(
        2 * len(text.replace(" ", "")) / (len(piece_ids) + len(bpe_ids))
    )
    assert fallback_ratio == pytest.approx(
        sum(map(processor.is_byte, piece_ids)) / len(piece_ids)
    )
    assert fallback_ratio > 0


def test_normalized_entropy_ranges_from_zero_to_one():
    entropies = [
        normalized_entropy(np.array(ids))
        for ids in ([7] * 4, [1, 1, 2, 2], [1, 2, 3, 4])
    ]
    assert entropies == pytest.approx([0, 0.5, 1])


def test_dominant_script_is_chosen_by_letter_count():
    expected = {"ab привет": "Cyrillic", "été 中": "Latin", "12 €": None, "ᚠ": "Other"}
    assert {text: dominant_script(text.encode()) for text in expected} == expected


def test_sample_quality_results_match_reference_counts_and_labels(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_quality(spark, sample_folder()).collect()
    }
    for doc in sample_rows("documents"):
        row, counts = rows_by_id[doc["doc_id"]], reference_counts(doc["text"])
        assert tuple(row[name] for name in BASE_METRIC_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (row.base_failed and row.kept)
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in sample_rows("labels")
    ]
    high_quality_kept, low_quality_kept = (
        [
            row.kept
            for label, row in labelled_rows
            if label == target_label and not row.base_failed
        ]
        for target_label in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.99
    assert np.mean(low_quality_kept) < 0.2


def test_quality_bands_are_per_language_or_script_and_robust_to_duplicates(
    spark, pieces, byte_ranks
):
    def generate_runic_text(seed):
        return "".join(
            chr(0x16A0 + ord(char) % 32) if char != " " else " "
            for char in prose(seed, 200)
        )

    noise = " ".join(random.Random(i).randbytes(6).hex() for i in range(200))
    rows = [(seed, prose(seed, 200), "aa") for seed in range(20)]
    rows += [(seed, generate_runic_text(seed), None) for seed in range(20, 40)]
    rows += [
        (40, generate_runic_text(40), "aa"),
        (41, " | ".join(words(41, 200)), "aa"),
    ] + [(50 + n, noise, "aa") for n in range(50)]
    filtered_df = quality.drop_low_quality(
        create_dataframe(spark, rows, "doc_id bigint, text string, lang string"),
        pieces,
        byte_ranks,
    )
    assert values(filtered_df, "doc_id") == list(range(40))


def table_row(seed):
    # Synthetic low-quality text: pipe-delimited words.
    return " | ".join(words(seed, 200))


def near_copy(seed):
    return f"{table_row(41)} | page{seed}"


@pytest.mark.parametrize(
    ("junk", "count", "sources"),
    [
        (table_row, 60, 1),
        (table_row, 60, 20),
        (near_copy, 60, 20),
        (table_row, 180, 1),
        (near_copy, 600, 20),
    ],
)
def test_quality_bands_are_robust_to_many_low_quality_documents(
    spark, pieces, byte_ranks, junk, count, sources
):
    rows = [(seed, prose(seed, 200), f"site{seed % 20}") for seed in range(120)]
    rows += [
        (seed, junk(seed), f"site{seed % sources}") for seed in range(120, 120 + count)
    ]
    docs_df = create_dataframe(spark, rows, "doc_id bigint, text string, source string")
    assert values(
        quality.drop_low_quality(docs_df, pieces, byte_ranks), "doc_id"
    ) == list(range(120))


def test_small_low_quality_sources_do_not_outweigh_large_clean_source(
    spark, pieces, byte_ranks
):
    rows = [(seed, prose(seed, 200), "library") for seed in range(180)]
    rows += [(seed, table_row(seed), f"site{seed}") for seed in range(180, 200)]
    docs_df = create_dataframe(spark, rows, "doc_id bigint, text string, source string")
    assert values(
        quality.drop_low_quality(docs_df, pieces, byte_ranks), "doc_id"
    ) == list(range(180))


def test_high_variance_language_gets_wide_quality_band(spark, pieces, byte_ranks):
    metrics_df = quality.compute_quality_metrics(
        documents(spark, [(seed, prose(seed, 200)) for seed in range(100)]),
        pieces,
        byte_ranks,
    )
    high_variance_df = metrics_df.withColumn(
        "chars_per_token", 3 + metrics_df.doc_id / 50
    )
    assert (
        quality.apply_quality_rules(
            high_variance_df, quality.fit_quality_bands(high_variance_df)
        )
        .filter("NOT kept")
        .isEmpty()
    )


def test_assess_quality_handles_edge_cases(spark, pieces, byte_ranks):
    numeric_text = " ".join(map(str, range(30)))
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3, 50)),
        (3, prose(3, 50)),
        (None, prose(4, 200_000)),
        (5, numeric_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assessed_df = quality.assess_quality(docs_df, pieces, byte_ranks)
    expected = [
        (1, 0, False),
        (2, 0, False),
        (3, 50, True),
        (3, 50, True),
        (None, 200_000, True),
        (5, 30, True),
    ]
    assert to_multiset(assessed_df, "doc_id", "n_words", "kept") == Counter(expected)
    assert quality.assess_quality(docs_df.limit(0), pieces, byte_ranks).isEmpty()
