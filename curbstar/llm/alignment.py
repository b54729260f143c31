"""Longest common subsequence (LCS) using bit-parallel dynamic programming (Hyyrö, 2004)."""

from collections.abc import Hashable, Sequence


def longest_common_subsequence(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return an LCS as ascending index pairs, preferring an early end and a late start in ``text``."""
    masks = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    match_positions = [
        position for position, symbol in enumerate(text) if symbol in masks
    ]

    # Bit i of a DP row is 0 when pattern[i] extends the LCS with the current text prefix.
    full_mask = (1 << len(pattern)) - 1
    dp_rows = [full_mask]
    for position in match_positions:
        match_bits = dp_rows[-1] & masks[text[position]]
        dp_rows.append(
            (dp_rows[-1] + match_bits | dp_rows[-1] - match_bits) & full_mask
        )

    pairs = []
    i = len(pattern) - 1
    j = len(match_positions) - 1
    while i >= 0 and j >= 0:
        extends_current = not dp_rows[j + 1] >> i & 1
        extends_previous = not dp_rows[j] >> i & 1
        if pattern[i] == text[match_positions[j]] and (
            pairs or extends_current and not extends_previous
        ):
            pairs.append((i, match_positions[j]))
            i, j = i - 1, j - 1
        elif extends_current:
            j -= 1
        else:
            i -= 1
    return pairs[::-1]


def longest_contiguous_run(pairs: Sequence[tuple[int, int]]) -> int:
    """Return the length of the longest run of index pairs that is contiguous in both sequences."""
    max_length, run_length, previous_pair = 0, 0, None
    for i, j in pairs:
        run_length = run_length + 1 if previous_pair == (i - 1, j - 1) else 1
        max_length = max(max_length, run_length)
        previous_pair = (i, j)
    return max_length


def contains(text: list, sublist: list) -> bool:
    """Return whether ``sublist`` is non-empty and occurs contiguously in ``text``."""
    return bool(sublist) and any(
        text[i : i + len(sublist)] == sublist
        for i, symbol in enumerate(text)
        if symbol == sublist[0]
    )
