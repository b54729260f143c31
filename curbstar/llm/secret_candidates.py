"""Detect candidate secrets and extract the features used to classify them."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import regex

# Keywords commonly used in credential names.
CREDENTIAL_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    "passwd",
    "password",
    "pwd",
    "secret",
    "token",
)
# Each pattern captures the candidate in group 1. When candidates overlap, the earlier rule takes priority.
RULES = {
    "private_key": re.compile(
        r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----\s+([A-Za-z0-9+/=]{16,}(?:\r?\n[A-Za-z0-9+/=]+)*)"
    ),
    "web_token": re.compile(r"(eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})"),
    "url_password": re.compile(r"://[^\s:/@]{1,64}:([^\s/@]{3,256})@"),
    # Matching the operator first and looking behind for the name is much faster, but requires the regex module.
    "assignment": regex.compile(
        r"""[:=](?<=(?i:\L<names>)["']?[ \t]*.)[=>]?[ \t]*["']?([^\s"',;]{6,})""",
        names=CREDENTIAL_WORDS,
    ),
    "random_string": re.compile(
        r"(?a)(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))([\w+/-]+={0,2})"
    ),
}
MEASURES = (
    "length",
    "entropy",
    "class_transitions",
    "sequential_transitions",
    "digit_share",
    "upper_share",
    "symbol_share",
    "hex_share",
    "dictionary_coverage",
    "is_assigned",
    "is_quoted",
    "follows_credential_word",
    "is_in_address",
)
# Matches words in prose, paths and identifiers, splitting on camelCase boundaries.
NAME_WORD = "[A-Z]?[a-z]+|[A-Z]+(?![a-z])"

_NAME_WORD = re.compile(NAME_WORD)
_ASSIGNMENT_PATTERN = re.compile(r"""[:=]>?\s*["']?$""")
_CONTEXT_CHARS = 48
_WORDS_BEFORE, _WORDS_AFTER = 3, 1


class Candidate(NamedTuple):
    start: int
    end: int
    rule: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Return all candidates in the text ordered by position, merging overlapping spans."""
    spans = sorted(
        (*match.span(1), priority)
        for priority, pattern in enumerate(RULES.values())
        for match in pattern.finditer(text)
    )
    merged = []
    for start, end, priority in spans:
        if merged and start < merged[-1][1]:
            merged[-1] = (
                merged[-1][0],
                max(end, merged[-1][1]),
                min(priority, merged[-1][2]),
            )
        else:
            merged.append((start, end, priority))
    return (
        Candidate(start, end, list(RULES)[priority]) for start, end, priority in merged
    )


class CandidateFeatureExtractor:
    """Computes a candidate's numeric features (``measures``, in ``MEASURES`` order) and context (``neighbours``)."""

    def __init__(self, dictionary: Iterable[str]) -> None:
        self._dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            self._dictionary.add_word(word)
        self._dictionary.make_automaton()

    def __call__(self, text: str, start: int, end: int) -> dict:
        value = text[start:end]
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        after = text[end : end + _CONTEXT_CHARS]
        length = len(value)
        num_pairs = max(len(value) - 1, 1)
        char_classes = [_character_class(character) for character in value]
        neighbours = [
            word.lower() for word in _NAME_WORD.findall(before)[-_WORDS_BEFORE:]
        ]
        measures = (
            length,
            -sum(
                count / length * math.log2(count / length)
                for count in Counter(value).values()
            ),
            sum(a != b for a, b in pairwise(char_classes)) / num_pairs,
            sum(abs(ord(a) - ord(b)) <= 1 for a, b in pairwise(value)) / num_pairs,
            *(
                char_classes.count(char_class) / length
                for char_class in ("digit", "upper", "symbol")
            ),
            sum(character in "0123456789abcdefABCDEF" for character in value) / length,
            self._coverage(value.lower()),
            bool(_ASSIGNMENT_PATTERN.search(before)),
            before.endswith(("'", '"')),
            any(word.endswith(CREDENTIAL_WORDS) for word in neighbours[-2:]),
            after.startswith("@"),
        )
        neighbours += [
            f"then {word.lower()}" for word in _NAME_WORD.findall(after)[:_WORDS_AFTER]
        ]
        return {
            "measures": [float(measure) for measure in measures],
            "neighbours": neighbours,
        }

    def _coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words."""
        matches = self._dictionary.iter(value) if len(self._dictionary) else ()
        return len(
            {
                index
                for last, length in matches
                for index in range(last - length + 1, last + 1)
            }
        ) / len(value)


def _character_class(character: str) -> str:
    if character.isalpha():
        return "upper" if character.isupper() else "lower"
    return "digit" if character.isdigit() else "symbol"
