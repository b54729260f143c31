import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from curbstar.llm import queries
from curbstar.llm.lattice import Lattices, UnigramModel
from curbstar.llm.lm_scoring import score_documents
from tests.llm.support import (
    documents,
    prose,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)

WORDS = ["the", "a", "unbelievably", "é😀", "x1,", "\0"]


@pytest.fixture(scope="module")
def model(pieces):
    return UnigramModel.from_vocabulary(pieces)


def segmentations(content, weights):
    if not content:
        yield [], 1.0
    for length in range(1, len(content) + 1):
        if content[:length] in weights:
            for suffix_pieces, weight in segmentations(content[length:], weights):
                yield [content[:length], *suffix_pieces], weights[
                    content[:length]
                ] * weight


def reference_log10_prob(text, model):
    """Compute the log10 probability of the full text with the forward algorithm."""
    log_probs = dict(zip(model.pieces, np.log(model.probabilities)))
    content = b"".join(b" " + word for word in (text or "").encode().lower().split())
    forward = [0.0]
    for end in range(1, len(content) + 1):
        starts = [
            start
            for start in range(max(0, end - 48), end)
            if content[start:end] in log_probs
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[start] + log_probs[content[start:end]] for start in starts]
            )
        )
    return (forward[-1] + math.log(model.probabilities[-1])) / math.log(10)


def reference_base_scores(rows):
    """Yield the token counts and smoothed unigram base score for each (doc_id, text, held_out) row."""
    tokenised = [
        (doc_id, [*(text or "").encode().lower().split(), None], held_out)
        for doc_id, text, held_out in rows
    ]
    counts = Counter(
        token for _, tokens, held_out in tokenised if not held_out for token in tokens
    )
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, tokens, held_out in tokenised:
        score = sum(math.log10((counts[token] + 0.1) / denominator) for token in tokens)
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), pytest.approx(score)


def test_piece_probabilities_sum_to_one_and_favour_earlier_pieces(model):
    weights = dict(zip(model.pieces, model.probabilities))
    assert model.probabilities.sum() == pytest.approx(1)
    assert weights[b" the"] > weights[b" council"] > weights[b"\xff"] > 0


def test_forward_backward_matches_brute_force_segmentation(model):
    weights = dict(zip(model.pieces, model.probabilities))
    word_probs = []
    expected_counts = Counter()
    for occurrences, word in enumerate(WORDS, 1):
        paths = list(segmentations(f" {word}".encode(), weights))
        word_probs.append(sum(weight for _, weight in paths))
        for piece, weight in (
            (piece, weight) for path, weight in paths for piece in path
        ):
            expected_counts[piece] += occurrences * weight / word_probs[-1]
    lattices = Lattices(model)
    assert lattices.log_probabilities(pa.array(WORDS)) == pytest.approx(
        np.log(word_probs)
    )
    counts = lattices.expected_counts(pa.array(WORDS), np.arange(1, len(WORDS) + 1))
    assert {
        piece: count for piece, count in zip(model.pieces, counts) if count
    } == pytest.approx(dict(expected_counts))


def test_sample_base_scores_match_reference_and_adaptation_improves_held_out_scores(
    spark, model
):
    texts = sorted((row["doc_id"], row["text"]) for row in sample_rows("documents"))
    rows = [
        (doc_id, text, zlib.crc32(b"%d" % doc_id) % 10 == 0) for doc_id, text in texts
    ]
    scored_rows = sorted(queries.document_likelihood(spark, sample_folder()).collect())
    assert [tuple(row)[:6] for row in scored_rows] == list(reference_base_scores(rows))
    held_out_scores = [
        (row.score, text)
        for row, (_, text, held_out) in zip(scored_rows, rows)
        if held_out and 300 < len(text) < 1500
    ]
    assert held_out_scores
    assert all(
        reference_log10_prob(text, model) < score < 0 for score, text in held_out_scores
    )


@pytest.mark.parametrize("broadcast_words", [0, 5])
def test_edge_case_scores_match_reference_with_joined_or_broadcast_words(
    spark, model, broadcast_words
):
    texts = [(1, None), (2, ""), (3, prose(3, 40)), (3, prose(3, 40))]
    texts += [(4, "The\x0bTHE É " + "ab" * 3000), (9, "the new")]
    docs_df = with_clashing_columns(documents(spark, [*texts, (None, "the")]))
    scored_df = score_documents(
        docs_df, col("doc_id") > 5, model, adaptation=0, broadcast_words=broadcast_words
    )
    scored_rows = sorted(scored_df.collect(), key=lambda row: row.doc_id or 99)
    rows = [
        *((doc_id, text, doc_id > 5) for doc_id, text in texts),
        (None, "the", True),
    ]
    assert [tuple(row)[:6] for row in scored_rows] == list(reference_base_scores(rows))
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference_log10_prob(text, model) for _, text, _ in rows]
    )


def test_held_out_documents_are_excluded_from_training_regardless_of_length(
    spark, model
):
    rows = [(1, "a b", True), (2, prose(2, 300_000), True)]
    scored_rows = sorted(
        score_documents(
            documents(spark, [row[:2] for row in rows]), lit(True), model
        ).collect()
    )
    assert [tuple(row)[:6] for row in scored_rows] == list(reference_base_scores(rows))
    assert scored_rows[0].score == pytest.approx(reference_log10_prob("a b", model))


def test_empty_input_returns_no_scores(spark, model):
    assert score_documents(documents(spark, []), lit(False), model).isEmpty()
