"""Byte-level BPE tokenisation using overlapping chunks.

Long texts are split into overlapping chunks, which are pre-tokenised in separate tasks. A chunk that starts
inside a pre-token splits its first characters incorrectly, but the split pattern has no lookbehind, so adjacent
chunks agree from their first shared boundary onwards. The chunks are merged at that boundary and each
pre-token is encoded independently, which produces exactly the same ids as encoding the full text.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    explode,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from curbstar.llm.tasks import (
    vectorize_text_function,
    ship_library,
    slice_by_size,
    make_text_udf,
    sanitize_text,
)
from curbstar.llm.vocabularies import ByteRanks, EncodingCache

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256

# Truncation can change a chunk's last two pre-tokens, e.g. when 're is cut short and splits into ' and r.
_UNSTABLE_PRETOKENS = 2
_MATCH_ALL_PATTERN = r"[\s\S]+"


def encode(
    docs: DataFrame,
    vocabulary: ByteRanks,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Tokenise each row and return ``doc_id`` and ``token_ids``, without special tokens.

    Null and empty texts produce no tokens. Rows with null or duplicate ids are encoded normally. Chunk size and
    overlap do not affect the result. Texts that fit in one chunk are encoded without a shuffle or merge.
    """
    if chunk_chars < 1 or overlap_chars < 0:
        raise ValueError(
            "chunk_chars must be positive and overlap_chars must not be negative"
        )
    spark = docs.sparkSession
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    fits_in_chunk = length("text") <= chunk_chars + overlap_chars
    encode_udf = make_text_udf(
        spark,
        lambda: vectorize_text_function(make_text_encoder(vocabulary)),
        "array<int>",
    )
    single_chunk_df = texts.filter(fits_in_chunk).select(
        "doc_id", encode_udf("text").alias("token_ids")
    )
    return single_chunk_df.union(
        _encode_in_chunks(
            texts.filter(~fits_in_chunk), vocabulary, chunk_chars, overlap_chars
        )
    )


def decode_tokens(
    spark: SparkSession, token_ids: str | Column, vocabulary: ByteRanks
) -> Column:
    """Decode token ids to raw bytes. The result may be invalid UTF-8, since a token can end mid-character.

    Return null if the array is null or contains a null or out-of-vocabulary id.
    """
    ship_library(spark)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_token = {rank: token for token, rank in vocabulary.ranks().items()}
        unknown_id = max(id_to_token) + 1
        tokens = pa.array(map(id_to_token.get, range(unknown_id + 1)), pa.binary())
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for rows in slice_by_size(4 * lengths):
                ids = batch[rows].flatten().fill_null(unknown_id).to_numpy()
                token_bytes = tokens.take(
                    np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
                )
                offsets = np.concatenate([[0], np.cumsum(lengths[rows])])
                yield pc.binary_join(
                    pa.ListArray.from_arrays(
                        offsets, token_bytes, mask=batch[rows].is_null()
                    ),
                    b"",
                )

    return arrow_udf(decode_batches, "binary")(token_ids)


def make_text_encoder(vocabulary: ByteRanks) -> Callable[[str], np.ndarray]:
    """Return a function that encodes a text to token ids without chunking, for use inside a Spark task."""
    pre_tokenise = regex.compile(vocabulary.pattern).findall
    cache = _make_encoding_cache(vocabulary)
    return lambda text: cache.ids(pre_tokenise(text))


def merge_chunk_boundaries(
    text: str, chunk_boundaries: list[np.ndarray], pattern: regex.Pattern
) -> Iterator[list[int]]:
    """Merge per-chunk pre-token boundaries into the boundaries of the full text.

    Boundaries are yielded in runs, each starting where the previous one ended. If a pre-token extends past the overlap
    and two chunks share no boundary, the text is re-split from the last stable boundary until the boundaries align.
    """
    position = 0
    for boundaries in chunk_boundaries:
        stable = (
            boundaries
            if boundaries[-1] == len(text)
            else boundaries[:-_UNSTABLE_PRETOKENS]
        )
        while len(stable) and position < stable[-1]:
            remaining = stable[np.searchsorted(stable, position) :]
            run = (
                remaining.tolist()
                if remaining[0] == position
                else [position, pattern.match(text, position).end()]
            )
            yield run
            position = run[-1]


def _make_encoding_cache(vocabulary: ByteRanks) -> EncodingCache:
    return EncodingCache(vocabulary.encoder(_MATCH_ALL_PATTERN))


def _encode_in_chunks(
    texts: DataFrame, vocabulary: ByteRanks, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    # Each match advances by one chunk and captures that chunk plus the overlap.
    chunk_pattern = lit(
        f"(?s)(?=(.{{1,{chunk_chars + overlap_chars}}})).{{1,{chunk_chars}}}"
    )
    chunk_cols = posexplode(regexp_extract_all("text", chunk_pattern, 1)).alias(
        "number", "chunk"
    )
    chunks = texts.select("doc_id", xxhash64("text").alias("text_hash"), "text").select(
        "doc_id", "text_hash", chunk_cols
    )
    distinct_chunks = chunks.groupBy("doc_id", "text_hash", "number", "chunk").agg(
        count("*").alias("copies")
    )

    lengths_udf = make_text_udf(
        texts.sparkSession,
        partial(_make_pre_tokeniser, vocabulary.pattern),
        "array<int>",
    )
    pre_tokenised_df = distinct_chunks.withColumn("lengths", lengths_udf("chunk"))
    grouped_df = pre_tokenised_df.groupBy("doc_id", "text_hash", "copies").agg(
        sort_array(collect_list(struct("number", "chunk", "lengths"))).alias("chunks")
    )

    def merge_and_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pattern = regex.compile(vocabulary.pattern)
        cache = _make_encoding_cache(vocabulary)
        for document in (row.values for batch in batches for row in batch):
            text = "".join(
                chunk[:chunk_chars] for chunk in document.field("chunk").to_pylist()
            )
            boundaries = [
                np.cumsum(
                    np.concatenate(
                        [[chunk_index * chunk_chars], lengths.values.to_numpy()]
                    )
                )
                for chunk_index, lengths in enumerate(document.field("lengths"))
            ]
            runs = merge_chunk_boundaries(text, boundaries, pattern)
            ids = [
                cache.ids(map(text.__getitem__, map(slice, run, run[1:])))
                for run in runs
            ]
            yield pa.array([np.concatenate(ids)], pa.list_(pa.int32()))

    encoded_df = grouped_df.withColumn(
        "token_ids", arrow_udf(merge_and_encode, "array<int>")("chunks")
    )
    return encoded_df.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id", "token_ids"
    )


def _make_pre_tokeniser(pattern: str) -> Callable[[pa.Array], list]:
    pre_tokenise = regex.compile(pattern).findall
    return vectorize_text_function(
        lambda chunk: np.fromiter(map(len, pre_tokenise(chunk)), np.int32)
    )
