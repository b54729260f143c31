"""Vectorised word splitting and hashing for Arrow text arrays, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Longer words are rare, and cheaper to hash individually than in vectorised 8-byte chunks.
_SHORT_WORD_BYTES = 32


class Words(NamedTuple):
    """Word hashes for a batch of texts, in order."""

    hashes: np.ndarray
    # The words of text i are hashes[offsets[i] : offsets[i + 1]].
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_not_blank(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (content != 0x20) & (content - np.uint8(0x09) > 4)


def is_alphanumeric(content: np.ndarray) -> np.ndarray:
    """Return a mask of lowercase ASCII letters, digits and all non-ASCII bytes."""
    return (
        (content - np.uint8(ord("a")) < 26)
        | (content - np.uint8(ord("0")) < 10)
        | (content >= 0x80)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_words(texts: pa.Array, is_word_byte=is_not_blank) -> Words:
    """Compute a 64-bit hash for each maximal run of bytes that satisfy ``is_word_byte``."""
    content, offsets = raw_bytes(texts)
    # Insert a space before each text so words do not merge across text boundaries.
    content = np.concatenate(
        [np.insert(content, offsets[:-1], 0x20), np.full(8, 0x20, np.uint8)]
    )
    word_mask = is_word_byte(content)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return Words(
        _hash_spans(content, starts, lengths),
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def _hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            content[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
