"""Vocabulary files for public tokenizers, read on the driver and serialised with the tasks."""

import base64
import os
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

# Pre-tokenisation pattern used to build the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def _read_vocabulary_file(path: str | None, default_name: str) -> bytes:
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


@dataclass(frozen=True)
class ByteRanks:
    """A byte-level BPE vocabulary. Each line holds a Base64-encoded token and its rank, which is also its id."""

    content: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> "ByteRanks":
        """Load a rank file, defaulting to the multilingual vocabulary in ``$TOKENIZER_DIR``."""
        return cls(_read_vocabulary_file(path, BYTE_RANKS_FILE), pattern)

    def ranks(self) -> dict[bytes, int]:
        fields = self.content.split()
        return dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )

    def encoder(self, pattern: str | None = None) -> Callable[[str], list[int]]:
        """Return an encoder that applies BPE merges to each pattern match, lowest rank first."""
        pattern = pattern or self.pattern
        ranks = self.ranks()
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary."""

    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to the byte-fallback model in ``$TOKENIZER_DIR``."""
        return cls(_read_vocabulary_file(path, PIECE_MODEL_FILE))

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)


class EncodingCache(dict):
    """Caches token ids for short pieces of text, since a few frequent pieces make up most of any corpus."""

    MAX_ENTRIES = 300_000
    MAX_PIECE_LENGTH = 64

    def __init__(self, encode: Callable[[str | bytes], list[int]]) -> None:
        self._encode = encode

    def __missing__(self, piece: str | bytes) -> bytes:
        packed = array("i", self._encode(piece)).tobytes()
        if len(self) < self.MAX_ENTRIES and len(piece) <= self.MAX_PIECE_LENGTH:
            self[piece] = packed
        return packed

    def ids(self, pieces: Iterable[str | bytes]) -> np.ndarray:
        """Return the concatenated token ids of all pieces."""
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)
