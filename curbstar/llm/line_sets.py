"""Line token sets and set-similarity join filters, implemented on arrays within a single task."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbstar.llm.tasks import concat_ranges, slice_by_size
from curbstar.llm.words import hash_words, mix64

BUCKET_BITS = 20
SIGNATURE = ("signature0", "signature1", "signature2")
# A posting records one prefix token of a line. ``rest`` counts the tokens from that one to the end of the set.
POSTING = np.dtype(
    [
        ("line", "<i8"),
        *((name, "<i8") for name in SIGNATURE),
        ("token", "<i4"),
        ("size", "<i4"),
        ("rest", "<i4"),
    ]
    + [("crowded", "?")]
)

# The sort key packs the line index, token frequency class and token hash, so one sort orders every line's tokens.
_CLASS_BITS, _HASH_BITS = 6, 37
_MAX_POSTINGS_PER_SLICE = 16
_MAX_PARTNERS = 1024
_PAIRS_PER_BATCH = 1 << 17


class LineSets(NamedTuple):
    """Distinct tokens of each line that contains words, ordered within the line by ascending frequency."""

    lines: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def digests(self) -> np.ndarray:
        """Return an order-independent hash of each line's token set."""
        return np.add.reduceat(mix64(self.tokens), self.starts).view(np.int64)


def token_buckets(tokens: np.ndarray) -> np.ndarray:
    """Return the hash bucket used to count each token's occurrences."""
    return (tokens >> np.uint64(64 - BUCKET_BITS)).view(np.int64)


def frequency_classes(counts: np.ndarray) -> np.ndarray:
    """Bin counts on a log scale. The join is exact for any token order, but ordering by frequency makes it cheap."""
    return np.minimum(1.5 * np.log2(1 + counts), 2**_CLASS_BITS - 1).astype(np.uint8)


def build_line_sets(
    lines: pa.Array, freq_classes: np.ndarray | None = None
) -> LineSets:
    """Build token sets for a batch of lines. Words are split on ASCII whitespace and ASCII-lowercased."""
    words = hash_words(pc.ascii_lower(lines))
    non_empty = np.flatnonzero(words.counts)
    line_idx = np.repeat(np.arange(len(non_empty)), words.counts[non_empty])
    keys = line_idx.view(np.uint64) << np.uint64(
        _CLASS_BITS + _HASH_BITS
    ) | words.hashes >> np.uint64(64 - _HASH_BITS)
    if freq_classes is not None:
        keys |= freq_classes[token_buckets(words.hashes)].astype(
            np.uint64
        ) << np.uint64(_HASH_BITS)
    tokens = words.hashes[np.argsort(keys)]
    distinct = _change_mask(tokens) | _change_mask(line_idx)
    return LineSets(
        non_empty,
        np.add.reduceat(distinct, words.offsets[non_empty], dtype=np.int64),
        tokens[distinct],
    )


def build_prefix_postings(sets: LineSets, threshold: Fraction) -> np.ndarray:
    """Build postings for each distinct set's rarest tokens. Similar sets must share one of these (prefix filter).

    Each token flips one signature bit, so the Hamming distance between two signatures is a lower bound on the size
    of the sets' symmetric difference.
    """
    digests, unique_idx = np.unique(sets.digests(), return_index=True)
    sizes = sets.sizes[unique_idx]
    starts = sets.starts[unique_idx]
    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    token_idx = concat_ranges(starts, prefix_lengths)

    postings = np.zeros(len(token_idx), POSTING)
    postings["line"], postings["size"] = np.repeat(digests, prefix_lengths), np.repeat(
        sizes, prefix_lengths
    )
    postings["token"] = sets.tokens[token_idx] >> np.uint64(33)
    postings["rest"] = np.repeat(starts + sizes, prefix_lengths) - token_idx
    bits = np.uint64(1) << (sets.tokens & np.uint64(63))
    signature_parts = (sets.tokens >> np.uint64(6)).astype(np.uint16) % np.uint16(
        len(SIGNATURE)
    )
    for part, name in enumerate(SIGNATURE):
        signatures = np.bitwise_xor.reduceat(
            bits * (signature_parts == part), sets.starts
        )
        postings[name] = np.repeat(
            signatures[unique_idx].view(np.int64), prefix_lengths
        )
    return postings


def pack_by_slot(postings: np.ndarray, num_slots: int) -> pa.RecordBatch:
    """Pack postings into one binary row per slot, which is far cheaper to shuffle than one row per posting.

    Postings are partitioned into slots by token. Those of a token that is hot in this batch are flagged ``crowded``
    and spread across slots instead. One stays in the token's own slot to signal that its posting list is incomplete.
    """
    order = np.argsort(postings["token"])
    tokens = postings["token"][order]
    is_first = _change_mask(tokens)
    run_ids = np.cumsum(is_first)
    is_hot = np.bincount(run_ids)[run_ids] > _MAX_POSTINGS_PER_SLICE
    slot_ids = np.where(is_hot & ~is_first, postings["line"][order], tokens) % num_slots
    slot_order = np.argsort(slot_ids)
    packed = postings.take(order[slot_order])
    slot_ids = slot_ids[slot_order]
    packed["crowded"] = is_hot[slot_order]
    slot_starts = np.flatnonzero(_change_mask(slot_ids))
    offsets = pa.py_buffer(
        (np.append(slot_starts, len(slot_ids)) * POSTING.itemsize).astype(np.int32)
    )
    payloads = pa.Array.from_buffers(
        pa.binary(), len(slot_starts), [None, offsets, pa.py_buffer(packed.tobytes())]
    )
    return pa.record_batch(
        {"slot": slot_ids[slot_starts].astype(np.int64), "postings": payloads}
    )


def filter_candidate_postings(postings: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a slot's distinct postings that pass the length, positional and signature filters in at least one pair.

    Postings with too many candidates to compare here are kept unchecked, so there are no false negatives.
    """
    hot_tokens = np.unique(postings["token"][postings["crowded"]])
    unique_idx = np.unique(postings["line"] + postings["token"], return_index=True)[1]
    keys = (
        postings["token"][unique_idx].astype(np.int64) << 32
        | postings["size"][unique_idx]
    )
    order = np.argsort(keys)
    postings, keys = postings.take(unique_idx[order]), keys[order]
    size = postings["size"].astype(np.int64)
    remaining = postings["rest"].astype(np.int64)
    signatures = [postings[name].astype(np.uint64) for name in SIGNATURE]

    # The overlap of similar sets is at least this fraction of their combined size, and at most either one's ``rest``.
    ratio = threshold / (1 + threshold)
    max_candidate_size = remaining * ratio.denominator // ratio.numerator - size
    next_idx = np.arange(1, len(keys) + 1)
    ends = np.maximum(
        np.searchsorted(keys, keys - size + max_candidate_size, side="right"), next_idx
    )
    skip_check = (ends - next_idx > _MAX_PARTNERS) | np.isin(
        postings["token"], hot_tokens
    )
    is_candidate = next_idx <= np.maximum.accumulate(np.where(skip_check, ends, 0))

    pair_counts = np.where(skip_check, 0, ends - next_idx)
    for rows in slice_by_size(pair_counts, _PAIRS_PER_BATCH):
        a, b = np.repeat(next_idx[rows] - 1, pair_counts[rows]), concat_ranges(
            next_idx[rows], pair_counts[rows]
        )
        size_sum = size[a] + size[b]
        hamming = sum(
            np.bitwise_count(signature[a] ^ signature[b]) for signature in signatures
        )
        passes = (
            np.minimum(remaining[b], (size_sum - hamming) >> 1) * ratio.denominator
            >= size_sum * ratio.numerator
        )
        is_candidate[a[passes]] = is_candidate[b[passes]] = True
    return postings[is_candidate]


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and wherever a value differs from the previous one."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed
