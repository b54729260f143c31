"""Per-text metrics for the quality rules: repetition and tokenisation statistics from public vocabularies."""

import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import regex

from curbstar.llm.vocabularies import ByteRanks, EncodingCache, PieceModel
from curbstar.llm.words import mix64

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
# Unicode scripts with their own threshold bands. Letters from any other script are classified as Other.
SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Han Hiragana Katakana Hangul".split()
MEASURES_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "script string, chars_per_token double, byte_fallback_share double, token_entropy double, family bigint"
)

_SCRIPT = regex.compile(
    "|".join(rf"(?P<{script}>\p{{{script}}})" for script in SCRIPTS)
    + r"|(?P<Other>\p{L})"
)
_NOT_ASCII_LETTERS = bytes(byte for byte in range(256) if not bytes([byte]).isalpha())
_ASCII = bytes(range(128))
# Entropy grows with text length, so it is computed over chunks of about this many tokens.
_ENTROPY_TOKENS = 128
_POSITION_MULTIPLIERS = (
    mix64(np.arange(1, WINDOW_WORDS + 1, dtype=np.uint64)).view(np.int64) | 1
)


class TextMeasurer:
    """Computes a text's ``MEASURES_SCHEMA`` metrics. Words are split on ASCII whitespace and tokenised individually.

    Characters per token uses the mean token count of both tokenizers. Byte fallback and entropy use SentencePiece.
    """

    def __init__(self, piece_model: PieceModel, byte_ranks: ByteRanks) -> None:
        processor = piece_model.processor()
        bpe_encode = byte_ranks.encoder()
        self._is_fallback = np.array(processor.is_byte(list(range(len(processor)))))
        self._is_fallback[processor.unk_id()] = True

        def encode(word: bytes) -> list[int]:
            """Return the word's SentencePiece ids, followed by its negated byte-level BPE token count."""
            text = word.decode()
            return [*processor.encode(text), -len(bpe_encode(" " + text))]

        self._cache = EncodingCache(encode)

    def __call__(self, text: str) -> tuple:
        content = text.encode()
        words = content.split()
        if not words:
            return 0, 0, 0, 0, 0, None, None, None, None, None
        word_chars = len(text) - (len(content) - sum(map(len, words)))
        lines = [line for line in content.split(b"\n") if line and not line.isspace()]
        encoded = self._cache.ids(words)
        token_ids = encoded[encoded >= 0]
        mean_tokens = (len(token_ids) - encoded[encoded < 0].sum()) / 2
        return (
            len(words),
            word_chars,
            len(content) - len(content.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            count_repeated_words(words),
            dominant_script(content),
            word_chars / mean_tokens,
            np.count_nonzero(self._is_fallback[token_ids]) / max(len(token_ids), 1),
            normalized_entropy(token_ids),
            near_duplicate_key(words),
        )


def count_repeated_words(words: list[bytes]) -> int:
    """The number of words that lie in a window which the text has more than once."""
    ngrams = list(zip(*(words[offset:] for offset in range(WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, np.ones(WINDOW_WORDS, bool)))


def near_duplicate_key(words: list[bytes]) -> int:
    """Combine the min and max n-gram hashes into a key shared by exact duplicates and most near duplicates."""
    hashes = np.convolve(
        np.fromiter(map(zlib.crc32, words), np.int64, len(words)),
        _POSITION_MULTIPLIERS,
        "valid",
    )
    return int(hashes.min()) >> 1 ^ int(hashes.max())


def normalized_entropy(token_ids: np.ndarray) -> float:
    """Return the token entropy within equal-sized chunks, normalised by the maximum (all tokens distinct)."""
    if len(token_ids) < 2:
        return 1.0
    num_chunks = max(1, round(len(token_ids) / _ENTROPY_TOKENS))
    chunk_ids = np.arange(len(token_ids)) * num_chunks // len(token_ids)
    counts = np.unique(chunk_ids << 32 | token_ids, return_counts=True)[1]
    return max(
        0.0,
        1
        - (counts * np.log(counts)).sum()
        / (len(token_ids) * np.log(len(token_ids) / num_chunks)),
    )


def dominant_script(content: bytes) -> str | None:
    """Return the script with the most letters, breaking ties alphabetically, or None if there are no letters."""
    letter_counts = Counter(Latin=len(content.translate(None, _NOT_ASCII_LETTERS)))
    for character, count in Counter(content.translate(None, _ASCII).decode()).items():
        letter_counts[_script_of(character)] += count
    del letter_counts[None]
    return min(
        +letter_counts,
        key=lambda script: (-letter_counts[script], script),
        default=None,
    )


@lru_cache(maxsize=1 << 16)
def _script_of(character: str) -> str | None:
    match = _SCRIPT.match(character)
    return match and match.lastgroup
