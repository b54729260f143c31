"""Document scoring by marginal probability over a lattice of subword segmentations.

The subword pieces and their initial weights come from a public vocabulary. One expectation-maximisation (EM) step
over the training documents then partially adapts the weights to the corpus. A word unigram model with additive
smoothing is also reported as a baseline.

Both scores are sums over words, so each distinct word is counted and scored once. Frequent words would be hot join
keys, so their scores are broadcast, up to a fixed limit, and summed map-side. The remaining words are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbstar.llm.corpus import DOC_KEY, document_key
from curbstar.llm.lattice import Lattices, UnigramModel
from curbstar.llm.sums import sum_partition_arrays
from curbstar.llm.tasks import ship_library, slice_texts, sanitize_text, pad_to_schema
from curbstar.storage.locations import Location
from curbstar.storage.scratch import materialize, shuffles_released, temporary_folder

SMOOTHING = 0.1
ADAPTATION = 0.5
BROADCAST_WORDS = 300_000

_BROADCAST_WORD_BYTES = 64
_SLICE_BYTES = 6 << 20
_DOCUMENT_COLUMNS = [*DOC_KEY, "held_out"]
_MEASURES = ["n_known", "base_score", "score"]


@dataclass(frozen=True)
class _TrainingTotals:
    documents: int
    tokens: int
    distinct_tokens: int

    def base_score(self, count: Column) -> Column:
        return log10(
            (count + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct_tokens + 1))
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: UnigramModel,
    adaptation: float = ADAPTATION,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score every row.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS) token. The result
    has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and the log10
    probabilities ``base_score`` and ``score``. An ``adaptation`` of 0 keeps the vocabulary's original weights.

    A null or empty text is scored as a single EOS token, and texts and words have no length limit. Duplicate rows
    each count in training and are all returned. With no training rows, all tokens are unknown and the weights are
    unchanged. Other columns are ignored.
    """
    if not 0 <= adaptation < 1:
        raise ValueError("adaptation must be at least 0 and below 1")
    spark = docs.sparkSession
    ship_library(spark)
    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    texts = docs.select(
        *document_key(),
        is_held_out,
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
    )
    with temporary_folder(spark) as scratch, shuffles_released(spark):
        word_counts = materialize(_count_words(texts), scratch)
        totals = _compute_training_totals(texts, word_counts)
        if adaptation:
            model = model.adapted(
                np.append(_expected_piece_counts(word_counts, model), totals.documents),
                adaptation,
            )
        word_scores = materialize(_score_words(word_counts, totals, model), scratch)
        doc_scores = materialize(
            _aggregate_by_document(texts, word_scores, broadcast_words, scratch)
        )

    return doc_scores.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (F.round("n_known").cast("bigint") + int(totals.documents > 0)).alias(
            "n_known"
        ),
        lit(totals.tokens).cast("bigint").alias("train_tokens"),
        (col("base_score") + totals.base_score(lit(totals.documents))).alias(
            "base_score"
        ),
        (col("score") + math.log10(model.probabilities[-1])).alias("score"),
    )


def _split_into_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield size-bounded document batches, each with its flattened words and the row index of each word."""
    for docs in (
        batch[rows]
        for batch in batches
        for rows in slice_texts(batch["text"], _SLICE_BYTES)
    ):
        doc_words = pc.ascii_split_whitespace(pc.ascii_lower(docs["text"]))
        non_empty = pc.not_equal(doc_words.values, "")
        yield docs, doc_words.values.filter(non_empty), pc.list_parent_indices(
            doc_words
        ).filter(non_empty).to_numpy()


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` across all documents (``occurrences``) and across training documents (``count``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, words, doc_idx in _split_into_words(batches):
            encoded = words.dictionary_encode()
            word_ids = encoded.indices.to_numpy()
            vocab_size = len(encoded.dictionary)
            is_train = ~docs["held_out"].to_numpy(zero_copy_only=False)[doc_idx]
            counts = np.bincount(word_ids, minlength=vocab_size), np.bincount(
                word_ids[is_train], minlength=vocab_size
            )
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["word", "occurrences", "count"]
            )

    partial_counts = texts.select("held_out", "text").mapInArrow(
        count_partition, "word string, occurrences bigint, count bigint"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("count").alias("count")
    )


def _compute_training_totals(
    texts: DataFrame, word_counts: DataFrame
) -> _TrainingTotals:
    num_docs = texts.where("NOT held_out").count()
    num_words, vocab_size = word_counts.agg(
        F.sum("count"), count_if(col("count") > 0)
    ).first()
    return _TrainingTotals(
        num_docs, (num_words or 0) + num_docs, vocab_size + (num_docs > 0)
    )


def _expected_piece_counts(word_counts: DataFrame, model: UnigramModel) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        lattices = Lattices(model)
        batch_counts = (
            lattices.expected_counts(batch["word"], batch["count"].to_numpy())
            for batch in batches
        )
        return sum(batch_counts, np.zeros(len(model.pieces)))

    return sum_partition_arrays(
        word_counts.where("count > 0").select("word", "count"),
        run_e_step,
        len(model.pieces),
    )


def _score_words(
    word_counts: DataFrame, totals: _TrainingTotals, model: UnigramModel
) -> DataFrame:
    """Compute each word's per-occurrence contribution to a document's ``_MEASURES``."""

    def log10_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattices = Lattices(model)
        return (
            pa.array(lattices.log_probabilities(words) / math.log(10))
            for words in batches
        )

    return word_counts.select(
        "word",
        "occurrences",
        (col("count") > 0).cast("double").alias("n_known"),
        totals.base_score(col("count")).alias("base_score"),
        arrow_udf(log10_probabilities, "double")("word").alias("score"),
    )


def _collect_frequent_words(word_scores: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent short words, using a power-of-two frequency cutoff."""
    short_words = word_scores.where(octet_length("word") <= _BROADCAST_WORD_BYTES)
    freq_bucket = floor(log2("occurrences"))
    running_total, min_bucket = 0, 64
    for bucket, bucket_size in sorted(
        short_words.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        if (running_total := running_total + bucket_size) <= max_words:
            min_bucket = bucket
    return short_words.where(freq_bucket >= min_bucket).drop("occurrences").toArrow()


def _aggregate_by_document(
    texts: DataFrame, word_scores: DataFrame, broadcast_words: int, scratch: Location
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``copies``, ``n_words`` and the summed ``_MEASURES`` per distinct document."""
    frequent_words = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(word_scores, broadcast_words)
    )
    schema = StructType.fromDDL(
        "doc_rank bigint, text_hash bigint, held_out boolean, doc_id bigint, n_words bigint, "
        "n_known double, base_score double, score double, word string"
    )
    arrow_schema = to_arrow_schema(schema)

    def sum_frequent_word_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_vocab = frequent_words.value["word"].combine_chunks()
        measures = {
            name: np.append(frequent_words.value[name].to_numpy(), 0)
            for name in _MEASURES
        }
        for docs, words, doc_idx in _split_into_words(batches):
            word_ids = (
                pc.index_in(words, frequent_vocab)
                .fill_null(len(frequent_vocab))
                .to_numpy()
            )
            sums = docs.drop_columns("text").append_column(
                "n_words", pa.array(np.bincount(doc_idx, minlength=len(docs)))
            )
            for name, values in measures.items():
                sums = sums.append_column(
                    name,
                    pa.array(
                        np.bincount(doc_idx, values[word_ids], len(docs)), pa.float64()
                    ),
                )
            yield pad_to_schema(sums, arrow_schema)
            rare_idx = np.flatnonzero(word_ids == len(frequent_vocab))
            yield pad_to_schema(
                docs.select(_DOCUMENT_COLUMNS)
                .take(doc_idx[rare_idx])
                .append_column("word", words.take(rare_idx)),
                arrow_schema,
            )

    mapped = materialize(texts.mapInArrow(sum_frequent_word_scores, schema), scratch)
    frequent_words.destroy()
    rare_scores = (
        mapped.where("word IS NOT NULL")
        .groupBy(*_DOCUMENT_COLUMNS, "word")
        .count()
        .join(word_scores, "word")
    )
    rare_scores = rare_scores.select(
        *_DOCUMENT_COLUMNS,
        *((col(name) * col("count")).alias(name) for name in _MEASURES),
    )
    partial_scores = (
        mapped.where("word IS NULL")
        .drop("word")
        .unionByName(rare_scores, allowMissingColumns=True)
    )
    return partial_scores.groupBy(_DOCUMENT_COLUMNS).agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_words").alias("n_words"),
        F.count("n_words").alias("copies"),
        *((F.sum(name) / F.count("n_words")).alias(name) for name in _MEASURES),
    )
