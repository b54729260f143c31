"""Compute string probabilities under a unigram subword model, marginalised over all segmentations."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbstar.llm.tasks import slice_texts
from curbstar.llm.vocabularies import PieceModel
from curbstar.llm.words import raw_bytes

# Fixed end-of-text probability, since vocabularies do not provide a score for it.
END_PROBABILITY = 1e-3

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_ZIPF_OFFSET = 10
_LATTICE_BYTES = 1 << 16
# Finite substitute for log(0). Unlike -inf, subtracting it from itself does not produce NaN.
_LOG_ZERO = -1e30


@dataclass(frozen=True)
class UnigramModel:
    """UTF-8 subword pieces, including all single bytes, and their probabilities, with end-of-text probability last."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def from_vocabulary(cls, vocabulary: PieceModel) -> "UnigramModel":
        """Build a model from the vocabulary's piece scores. Fallback bytes get the weight of the rarest piece.

        Scores are treated as log probabilities. If all are integers, they are treated as negated ranks, as in a
        BPE vocabulary, and converted to probabilities using Zipf's law.
        """
        processor = vocabulary.processor()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        weights = (
            1 / (_ZIPF_OFFSET + np.minimum(-scores, len(ids)))
            if (scores % 1 == 0).all()
            else np.exp(scores)
        )
        weight_by_piece = defaultdict(
            float, {bytes([byte]): weights.min() for byte in range(256)}
        )
        for piece, weight in zip(processor.id_to_piece(ids), weights, strict=True):
            weight_by_piece[piece.replace(_WORD_START, " ").encode()] += weight
        piece_weights = np.fromiter(weight_by_piece.values(), float)
        return cls(
            list(weight_by_piece),
            np.append(
                piece_weights / piece_weights.sum() * (1 - END_PROBABILITY),
                END_PROBABILITY,
            ),
        )

    def adapted(self, counts: np.ndarray, weight: float) -> "UnigramModel":
        """Interpolate with the normalised ``counts``, weighted by ``weight``. Return self if all counts are zero."""
        if not counts.any():
            return self
        return replace(
            self,
            probabilities=(1 - weight) * self.probabilities
            + weight * counts / counts.sum(),
        )


class Lattices:
    """Runs the forward-backward algorithm over batches of words. Each word is prefixed with a space.

    Spaces only occur at the start of a piece, so a text's lattice is the concatenation of its word lattices.
    """

    def __init__(self, model: UnigramModel) -> None:
        # The last entry is for piece ID -1, the sentinel for a missing edge.
        self._log_weights = np.append(np.log(model.probabilities[:-1]), _LOG_ZERO)
        trie_nodes = {b"": 0}
        for piece in model.pieces:
            for length in range(1, len(piece) + 1):
                trie_nodes.setdefault(piece[:length], len(trie_nodes))
        arcs = sorted(
            (trie_nodes[prefix[:-1]] << 8 | prefix[-1], node)
            for prefix, node in trie_nodes.items()
            if prefix
        )
        self._arcs, self._arc_targets = np.array(arcs).T.copy()
        self._piece_at = np.full(len(trie_nodes), -1, np.int32)
        self._piece_at[[trie_nodes[piece] for piece in model.pieces]] = range(
            len(model.pieces)
        )

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        batch_log_probs = [
            self._recurse(edges_by_end, offsets[:-1], np.diff(offsets), 1)[
                offsets[1:] - 1
            ]
            for _, offsets, _, edges_by_end in self._edges(words)
        ]
        return np.concatenate([[], *batch_log_probs])

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
        piece_counts = np.zeros(len(self._log_weights) - 1)
        for row_slice, offsets, edges_by_start, edges_by_end in self._edges(words):
            first_positions = offsets[:-1]
            last_positions = offsets[1:] - 1
            lengths = np.diff(offsets)
            forward_log_probs = self._recurse(edges_by_end, first_positions, lengths, 1)
            log_alpha = np.roll(forward_log_probs, 1)
            log_beta = np.roll(
                self._recurse(edges_by_start, last_positions, lengths, -1), -1
            )
            log_alpha[first_positions] = log_beta[last_positions] = 0
            log_alpha += np.repeat(
                np.log(word_counts[row_slice]) - forward_log_probs[last_positions],
                lengths,
            )
            starts, end_offsets = np.nonzero(edges_by_start >= 0)
            piece_ids = edges_by_start[starts, end_offsets]
            edge_counts = np.exp(
                log_alpha[starts]
                + self._log_weights[piece_ids]
                + log_beta[starts + end_offsets]
            )
            piece_counts += np.bincount(piece_ids, edge_counts, len(piece_counts))
        return piece_counts

    def _edges(
        self, words: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's row slice, word offsets, and piece IDs by (start byte, length) and (end byte, length)."""
        for row_slice in slice_texts(words, _LATTICE_BYTES):
            data, offsets = raw_bytes(
                pc.binary_replace_slice(words[row_slice], 0, 0, " ")
            )
            word_ends = np.repeat(offsets[1:], np.diff(offsets))
            starts = np.arange(len(data))
            nodes = np.zeros(len(data), np.int64)
            matches_by_length = []
            while len(starts):
                arc_keys = nodes << 8 | data[starts + len(matches_by_length)]
                arc_indices = np.minimum(
                    np.searchsorted(self._arcs, arc_keys), len(self._arcs) - 1
                )
                has_arc = self._arcs[arc_indices] == arc_keys
                starts = starts[has_arc]
                nodes = self._arc_targets[arc_indices[has_arc]]
                matches_by_length.append((starts, self._piece_at[nodes]))
                has_next_byte = starts + len(matches_by_length) < word_ends[starts]
                starts = starts[has_next_byte]
                nodes = nodes[has_next_byte]
            edges_by_start, edges_by_end = np.full(
                (2, len(data), len(matches_by_length)), -1, np.int32
            )
            for end_offset, (starts, piece_ids) in enumerate(matches_by_length):
                edges_by_start[starts, end_offset] = edges_by_end[
                    starts + end_offset, end_offset
                ] = piece_ids
            yield row_slice, offsets, edges_by_start, edges_by_end

    def _recurse(
        self,
        incoming_edges: np.ndarray,
        start_positions: np.ndarray,
        lengths: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return, for each byte, the total log probability of paths from its word's start position through that byte."""
        order = np.argsort(-lengths)
        start_positions = start_positions[order]
        log_probs = np.zeros(len(incoming_edges))
        active_word_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        # Sliding window of node log probabilities for each word, most recent first.
        recent_log_probs = np.zeros((1, len(start_positions)))
        for step, num_active in enumerate(active_word_counts):
            positions = start_positions[:num_active] + direction * step
            recent_log_probs = recent_log_probs[: incoming_edges.shape[1], :num_active]
            path_log_probs = (
                recent_log_probs
                + self._log_weights[
                    incoming_edges[positions, : len(recent_log_probs)].T
                ]
            )
            max_log_probs = path_log_probs.max(axis=0)
            log_probs[positions] = max_log_probs + np.log(
                np.exp(np.maximum(path_log_probs - max_log_probs, -700)).sum(axis=0)
            )
            recent_log_probs = np.vstack([log_probs[positions], recent_log_probs])
        return log_probs
