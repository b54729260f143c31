import hashlib
import struct
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from curbstar.llm import bpe, queries
from curbstar.llm.vocabularies import SPLIT_PATTERN, ByteRanks
from tests.llm.support import (
    documents,
    prose,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, create_dataframe

PATTERN = regex.compile(SPLIT_PATTERN)
EDGE_CASE_TEXTS = [
    "they're   here\n\n  it's 12345678901234567890 o'clock!!!'ll ",
    "a" * 300 + " " * 300 + "b",
    "日本語のテキスト😀😀 é́\xa0\xa0x\x1c\x1d \x85 <|endoftext|>\0\r\n" * 5,
]


@cache
def whole_text_encoding():
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ByteRanks.load().ranks(),
        special_tokens={},
    )


def expected_ids(text):
    return tuple(whole_text_encoding().encode_ordinary(text or ""))


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.text("'relsv \n1.é", min_size=1, max_size=60),
    st.integers(1, 12),
    st.integers(0, 12),
)
def test_merged_chunk_boundaries_match_full_text_split(text, chunk_chars, overlap):
    chunks = {
        start: text[start : start + chunk_chars + overlap]
        for start in range(0, len(text), chunk_chars)
    }
    boundaries = [
        np.cumsum([start, *map(len, PATTERN.findall(chunk))])
        for start, chunk in chunks.items()
    ]
    assert [
        text[a:b]
        for offsets in bpe.merge_chunk_boundaries(text, boundaries, PATTERN)
        for a, b in pairwise(offsets)
    ] == PATTERN.findall(text)


def test_sample_encoding_matches_tiktoken_and_round_trips(spark):
    def build_expected_row(row):
        ids = expected_ids(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert to_multiset(queries.bpe_round_trip(spark, sample_folder())) == Counter(
        map(build_expected_row, sample_rows("documents"))
    )


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars", "long_words"),
    [(7, 0, 50), (40, 16, 500), (65_536, 256, 300_000)],
)
def test_chunked_encoding_matches_tiktoken_on_edge_cases(
    spark, byte_ranks, chunk_chars, overlap_chars, long_words
):
    long_text = prose(1, long_words)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, None),
        (8, ""),
        (9, long_text),
        (9, long_text),
        (None, long_text + "!"),
    ]
    encoded_df = bpe.encode(
        with_clashing_columns(documents(spark, rows)),
        byte_ranks,
        chunk_chars,
        overlap_chars,
    )
    actual = (
        encoded_df.withColumn(
            "decoded", bpe.decode_tokens(spark, "token_ids", byte_ranks)
        )
        .toArrow()
        .to_pylist()
    )
    assert Counter(
        (row["doc_id"], tuple(row["token_ids"]), row["decoded"]) for row in actual
    ) == Counter(
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_and_null_for_unknown_ids(spark, byte_ranks):
    partial_utf8_id = byte_ranks.ranks()[b"\xc3"]
    token_id_lists = [[partial_utf8_id], [], None, [None], [-1], [10**6]]
    df = create_dataframe(
        spark, list(enumerate(token_id_lists)), "number int, ids array<int>"
    )
    decoded = dict(
        df.select("number", bpe.decode_tokens(spark, "ids", byte_ranks)).collect()
    )
    assert decoded == dict(enumerate([b"\xc3", b"", None, None, None, None]))


def test_encode_empty_input_returns_no_rows(spark, byte_ranks):
    assert bpe.encode(documents(spark, []), byte_ranks).isEmpty()
