"""Jobs that run the corpus operators on a directory of Parquet tables: ``documents``, ``benchmark`` and ``pages``."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    length,
    lower,
    lpad,
    sha2,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbstar.llm import (
    bpe,
    chat,
    decontamination,
    html_text,
    language_id,
    line_dedup,
    lm_scoring,
    quality,
    simhash,
)
from curbstar.llm.corpus import held_out, read_table
from curbstar.llm.lattice import UnigramModel
from curbstar.llm.vocabularies import ByteRanks, PieceModel
from curbstar.operators.bloom import KeyBloomFilter

SCORING_FOLDS = 10
LANGUAGE_FOLDS = 5

_ROWS_PER_BATCH = 1000
_CHAT_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_tokens bigint, n_attachments bigint"
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its connected component of near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicate lines removed, along with the removed line numbers."""
    cleaned = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed_lines", size("removed_lines").cast("bigint"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = ByteRanks.load()
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        arrow_udf(_digest_ids, "string")("token_ids").alias("ids_sha256"),
        sha2(bpe.decode_tokens(spark, "token_ids", vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item or a paraphrase of one, and list the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contaminated(docs, benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its character count."""
    pages = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, quality flags and tokeniser fertility."""
    assessed = quality.assess_quality(
        read_table(spark, data_dir, "documents"), PieceModel.load(), ByteRanks.load()
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "band_group",
        *quality.MIN_SPREADS,
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word and subword lattice models trained on a 90% split."""
    model = UnigramModel.from_vocabulary(PieceModel.load())
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), held_out(SCORING_FOLDS), model
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, using a model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(LANGUAGE_FOLDS)
    )
    model = language_id.fit_language_model(docs.where("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return each one's counts and digests of its turns and loss spans.

    Single-segment conversations are processed without a shuffle. A digest needs the segments in order, so longer
    conversations are repartitioned by ``conv_id``, sorted, and each streamed through one task in batches.
    """
    schema = StructType.fromDDL(_CHAT_DIGESTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (segment for batch in batches for segment in batch.to_pylist())
        rows = (
            {"conv_id": key, **_digest_segments(group)}
            for key, group in groupby(segments, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    multi_segment_filter = KeyBloomFilter(
        formatted.where("segment IS DISTINCT FROM 0 OR piece > 0"), ["conv_id"]
    )
    repartitioned = multi_segment_filter.passing(formatted).repartition("conv_id")
    ordered = repartitioned.sortWithinPartitions(
        "conv_id", asc_nulls_last("segment"), "piece"
    )
    return (
        multi_segment_filter.failing(formatted)
        .mapInArrow(compute_digests, schema)
        .union(ordered.mapInArrow(compute_digests, schema))
    )


def _digest_ids(token_ids: pa.Array) -> pa.Array:
    digests = (
        hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
        for ids in token_ids
    )
    return pa.array(digests, pa.string())


def _digest_segments(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "n_attachments"), 0
    )
    for segment in segments:
        for role, text in chat.parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = chat.unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(segment["text"])
        counts["n_tokens"] += segment["n_tokens"]
        counts["n_attachments"] += len(segment["attachments"])
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
