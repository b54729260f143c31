"""Overlapping TF-IDF passages and latent-space cosine similarity search, computed within a single task."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbstar.llm.tasks import concat_ranges
from curbstar.llm.words import Words, hash_words, is_alphanumeric

# A passage is two consecutive blocks, so adjacent passages overlap by half.
BLOCK_WORDS = 16
NUM_TERMS = 1 << 20
# Sentinel term id for padding and for duplicate terms within a block. Its weight is zero.
NO_TERM = NUM_TERMS

_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_SCRIPTS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
# Latent-space estimates are noisy, so candidates only need to reach this fraction of the cosine threshold.
_LATENT_SLACK = 0.7
_PASSAGES_PER_BATCH = 512


def tokenise_words(texts: pa.Array) -> Words:
    """Split texts into case-folded alphanumeric words. In scripts written without spaces, each character is a word."""
    normalised = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    normalised = pc.replace_substring_regex(normalised, _OTHER_PUNCTUATION, " ")
    return hash_words(
        pc.replace_substring_regex(normalised, _UNSPACED_SCRIPTS, r" \1 "),
        is_alphanumeric,
    )


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - NUM_TERMS.bit_length())).astype(np.int32)


class Passages(NamedTuple):
    """Sliding-window passages for a batch of texts. Every text has at least one, and every word is covered."""

    blocks: np.ndarray
    first_block: np.ndarray
    text: np.ndarray
    first_word: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Passages":
        block_counts = np.maximum(2, -(-words.counts // BLOCK_WORDS))
        starts = np.cumsum(block_counts) - block_counts
        blocks = np.full((block_counts.sum(), BLOCK_WORDS), NO_TERM, np.int32)
        blocks.ravel()[concat_ranges(starts * BLOCK_WORDS, words.counts)] = (
            hashes_to_term_ids(words.hashes)
        )
        blocks.sort(axis=1)
        blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = NO_TERM
        text_idx = np.repeat(np.arange(len(starts)), block_counts - 1)
        first_block = concat_ranges(starts, block_counts - 1)
        return cls(
            blocks,
            first_block,
            text_idx,
            (first_block - starts[text_idx]) * BLOCK_WORDS,
        )

    def unit_vectors(
        self, idf: np.ndarray, selection: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term ids, L2-normalised TF-IDF weights and original norm of each selected passage."""
        first_block = self.first_block[selection]
        terms = np.sort(
            np.hstack([self.blocks[first_block], self.blocks[first_block + 1]]), axis=1
        )
        weights = idf.take(terms)
        in_both_blocks = terms[:, 1:] == terms[:, :-1]
        weights[:, :-1] *= np.float32(1) + in_both_blocks
        weights[:, 1:] *= ~in_both_blocks
        norms = np.maximum(
            np.sqrt(np.einsum("ij,ij->i", weights, weights)), np.float32(1)
        )
        return terms, weights / norms[:, None], norms


@dataclass(frozen=True)
class LatentSpace:
    """IDF weights for all terms, and singular vectors with one row per entry in the sorted ``terms``."""

    idf: np.ndarray
    terms: np.ndarray
    vectors: np.ndarray


class PassageIndex:
    """Index for searching passages by the cosine similarity of their TF-IDF vectors."""

    def __init__(self, space: LatentSpace, passages: Passages) -> None:
        self._idf = space.idf
        self._row_of = np.zeros(NUM_TERMS + 1, np.int32)
        self._row_of[space.terms] = np.arange(1, len(space.terms) + 1)
        weighted_vectors = space.idf[space.terms, None] * space.vectors
        self._term_vectors = np.vstack(
            [np.zeros_like(weighted_vectors[:1]), weighted_vectors]
        ).astype(np.float32)

        terms, weights, norms = passages.unit_vectors(space.idf)
        embeddings = self._folded_in(passages, slice(None)) / norms[:, None]
        # Scale so that a passage scores 1 against itself, regardless of how much the projection loses.
        self._probes = (
            embeddings / np.maximum((embeddings**2).sum(axis=1, keepdims=True), 1e-6)
        ).T.copy()
        nonzero = weights > 0
        self._cells = (np.arange(len(terms))[:, None] * (NUM_TERMS + 1) + terms)[
            nonzero
        ]
        self._cell_weights = weights[nonzero]

    def search(
        self, queries: Passages, min_cosine: float
    ) -> list[tuple[int, int, float]]:
        """Return (query passage, indexed passage, exact cosine) matches among candidates from the latent space."""
        matches = []
        for start in range(0, len(queries.text), _PASSAGES_PER_BATCH):
            selection = slice(start, start + _PASSAGES_PER_BATCH)
            terms, weights, norms = queries.unit_vectors(self._idf, selection)
            estimates = (
                self._folded_in(queries, selection) / norms[:, None]
            ) @ self._probes
            query_idx, candidate_idx = np.divmod(
                np.flatnonzero(estimates >= _LATENT_SLACK * min_cosine),
                estimates.shape[1],
            )
            cells = candidate_idx[:, None] * (NUM_TERMS + 1) + terms[query_idx]
            cell_idx = np.minimum(
                np.searchsorted(self._cells, cells), len(self._cells) - 1
            )
            cosines = (
                weights[query_idx]
                * self._cell_weights[cell_idx]
                * (self._cells[cell_idx] == cells)
            ).sum(axis=1)
            is_match = cosines >= min_cosine
            matches += zip(
                (start + query_idx[is_match]).tolist(),
                candidate_idx[is_match].tolist(),
                cosines[is_match].tolist(),
            )
        return matches

    def _folded_in(self, passages: Passages, selection: slice) -> np.ndarray:
        first_block = passages.first_block[selection]
        rows = self._row_of.take(
            passages.blocks[first_block[0] : first_block[-1] + 2].T
        )
        block_vectors = self._term_vectors.take(rows[0], axis=0)
        for term_rows in rows[1:]:
            block_vectors += self._term_vectors.take(term_rows, axis=0)
        return (
            block_vectors[first_block - first_block[0]]
            + block_vectors[first_block - first_block[0] + 1]
        )
