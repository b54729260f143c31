"""Detect benchmark contamination in training documents using latent semantic retrieval.

Documents and benchmark items are split into overlapping passages and weighted by TF-IDF, with IDF computed over
the whole corpus. The latent space is fitted by a distributed randomised SVD of the item passages, so every
dimension helps discriminate between items. Each document passage is projected into that space and matched by
cosine similarity. A candidate is a leak if the longest common subsequence (LCS) of the item and the surrounding
text covers enough of the item. LCS tolerates word substitutions, insertions and deletions. A lower coverage
threshold applies when the item's answer appears nearby.

The corpus is never shuffled. The benchmark is broadcast in size-bounded blocks, with one corpus scan per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from curbstar.llm.alignment import (
    longest_common_subsequence,
    contains,
    longest_contiguous_run,
)
from curbstar.llm.corpus import DOC_KEY, document_key, anti_join_by_key
from curbstar.llm.passages import (
    BLOCK_WORDS,
    NO_TERM,
    NUM_TERMS,
    LatentSpace,
    PassageIndex,
    Passages,
    tokenise_words,
    hashes_to_term_ids,
)
from curbstar.llm.sums import sum_partition_arrays
from curbstar.llm.svd import right_singular_vectors
from curbstar.llm.tasks import make_text_udf, slice_texts, sanitize_text
from curbstar.llm.words import Words
from curbstar.storage.scratch import materialize, temporary_folder

# Items longer than this are split into evenly sized sections, each matched as a separate item.
SECTION_WORDS = 256

_MATCHES_SCHEMA = (
    "array<struct<item_id bigint, first_word int, last_word int, cosine double, coverage double, "
    "verbatim_words int, answer_found boolean>>"
)


@dataclass(frozen=True)
class LeakRules:
    """Retrieval settings and thresholds for leak detection.

    Coverage is the fraction of an item included in its LCS with a document, measured by word count or by
    IDF weight, whichever is lower. ``block_words`` limits the number of benchmark words per broadcast.
    """

    dimensions: int = 128
    min_cosine: float = 0.3
    min_coverage: float = 0.5
    min_coverage_with_answer: float = 0.35
    min_verbatim_words: int = 13
    block_words: int = 100_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per item occurrence in a document: ``DOC_KEY``, ``doc_id``, ``item_id`` and match details.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. Matching ignores case and punctuation.
    Documents and items can be any length, and never match if they are null or contain no words. Duplicate rows in
    either input count once, but distinct items with identical text are all reported. Other columns are ignored.
    """
    with temporary_folder(docs.sparkSession) as scratch_dir:
        sections = materialize(_split_into_sections(benchmark), scratch_dir)
        (total_words,) = sections.agg(F.sum(size("words"))).first()
        num_blocks = math.ceil((total_words or 0) / rules.block_words)
        idf = compute_idf(docs) if num_blocks else None
        block_id_col = pmod(xxhash64("item_id", "words"), lit(num_blocks))
        block_leaks = [
            _find_matches(docs, sections.filter(block_id_col == block_id), idf, rules)
            for block_id in range(num_blocks)
        ]
    empty_df = docs.limit(0).select(
        *document_key(), "doc_id", inline(lit(None).cast(_MATCHES_SCHEMA))
    )
    return reduce(
        DataFrame.union, (leaks for leaks in block_leaks if leaks is not None), empty_df
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Summarise :func:`find_leaks` per input row: ``doc_id``, ``contaminated``, ``item_ids`` and max ``coverage``."""
    leaks = find_leaks(docs, benchmark, rules).groupBy(DOC_KEY)
    leaks = leaks.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
    )
    joined_df = docs.select(*document_key(), "doc_id").join(leaks, DOC_KEY, "left")
    return joined_df.select(
        "doc_id",
        isnotnull("coverage").alias("contaminated"),
        coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_leaks`, preserving the input columns."""
    return anti_join_by_key(docs, find_leaks(docs, benchmark, rules))


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hashed term over all word blocks in the corpus."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_TERMS + 1, np.int64)
        num_blocks = 0
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in slice_texts(batch["text"])
        ):
            passages = Passages.of(tokenise_words(texts))
            np.add.at(counts, passages.blocks.ravel(), 1)
            num_blocks += len(passages.blocks)
        return np.append(counts[:NO_TERM], num_blocks)

    counts = sum_partition_arrays(
        docs.select(sanitize_text().alias("text")), count_terms, NUM_TERMS + 1
    )
    return np.append(1 + np.log((1 + counts[-1]) / (1 + counts[:-1])), 0).astype(
        np.float32
    )


def fit_latent_space(
    sections: DataFrame, term_ids: np.ndarray, idf: np.ndarray, dimensions: int
) -> LatentSpace:
    """Fit a truncated SVD to the passages of ``words``, a word-hash column whose sorted vocabulary is ``term_ids``."""

    def build_sparse_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passage_terms, weights, _ = Passages.of(
                _as_words(batch["words"])
            ).unit_vectors(idf)
            nonzero_mask = weights > 0
            offsets = np.append(0, np.cumsum(nonzero_mask.sum(axis=1)))
            csr_arrays = {
                "columns": np.searchsorted(term_ids, passage_terms[nonzero_mask]),
                "values": weights[nonzero_mask],
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays(offsets, array)
                    for name, array in csr_arrays.items()
                }
            )

    matrix = sections.select("words").mapInArrow(
        build_sparse_rows, "columns array<bigint>, values array<float>"
    )
    return LatentSpace(
        idf,
        term_ids,
        right_singular_vectors(matrix, len(term_ids), dimensions)[1].astype(np.float32),
    )


class _Matcher:
    """Matches texts against one block of benchmark sections."""

    def __init__(
        self, sections: pa.Table, latent_space: LatentSpace, rules: LeakRules
    ) -> None:
        self._rules, self._idf = rules, latent_space.idf
        self._item_ids = sections["item_id"].to_pylist()
        self._items, self._answers = (
            _as_words(sections[name].combine_chunks()) for name in ("words", "answer")
        )
        passages = Passages.of(self._items)
        self._section_of = passages.text
        self._index = PassageIndex(latent_space, passages)

    def __call__(self, texts: pa.Array) -> list[list[dict]]:
        words = tokenise_words(texts)
        passages = Passages.of(words)
        matches = [[] for _ in range(len(texts))]
        last_match_ends = {}
        for passage_idx, candidate_idx, cosine in self._index.search(
            passages, self._rules.min_cosine
        ):
            text_idx = passages.text[passage_idx]
            passage_start = passages.first_word[passage_idx]
            section_idx = self._section_of[candidate_idx]
            min_start = last_match_ends.get((text_idx, section_idx), 0)
            if passage_start >= min_start and (
                match := self._verified(
                    section_idx, words.of(text_idx), passage_start, min_start
                )
            ):
                matches[text_idx].append(
                    {"item_id": self._item_ids[section_idx], "cosine": cosine, **match}
                )
                last_match_ends[text_idx, section_idx] = match["last_word"] + 1
        return matches

    def _verified(
        self, section_idx: int, words: np.ndarray, passage_start: int, min_start: int
    ) -> dict | None:
        """Return match details for the candidate at word offset ``passage_start``, or None if it is not a leak."""
        rules = self._rules
        item = self._items.of(section_idx)
        answer = self._answers.of(section_idx)
        margin = len(item) * 3 // 2
        start = max(min_start, passage_start - margin)
        stop = passage_start + 2 * BLOCK_WORDS + margin
        lcs_pairs = longest_common_subsequence(
            item.tolist(), words[start:stop].tolist()
        )
        weights = self._idf[hashes_to_term_ids(item)].astype(float)
        coverage = min(
            len(lcs_pairs) / len(item),
            weights[[i for i, _ in lcs_pairs]].sum() / weights.sum(),
        )
        verbatim_words = longest_contiguous_run(lcs_pairs)
        answer_found = contains(
            words[start : stop + len(answer)].tolist(), answer.tolist()
        )
        min_coverage = (
            rules.min_coverage_with_answer if answer_found else rules.min_coverage
        )
        if not lcs_pairs or (
            coverage < min_coverage and verbatim_words < rules.min_verbatim_words
        ):
            return None
        span = {
            "first_word": start + lcs_pairs[0][1],
            "last_word": start + lcs_pairs[-1][1],
        }
        return {
            **span,
            "coverage": coverage,
            "verbatim_words": verbatim_words,
            "answer_found": answer_found,
        }


def _split_into_sections(benchmark: DataFrame) -> DataFrame:
    """Split items into deduplicated sections with ``item_id`` and the word-hash arrays ``words`` and ``answer``."""

    def hash_words(texts: pa.Array) -> pa.Array:
        words = tokenise_words(texts)
        return pa.ListArray.from_arrays(words.offsets, words.hashes.view(np.int64))

    hash_words_udf = make_text_udf(
        benchmark.sparkSession, lambda: hash_words, "array<bigint>"
    )
    answer_col = col("answer") if "answer" in benchmark.columns else lit(None)
    fields_df = benchmark.select(
        col("item_id").cast("bigint"),
        xxhash64(sanitize_text(), sanitize_text(answer_col)).alias("content"),
        posexplode(F.array(sanitize_text(), sanitize_text(answer_col))).alias(
            "field", "text"
        ),
    )
    grouped_by_item = (
        fields_df.distinct()
        .withColumn("words", hash_words_udf("text"))
        .groupBy("item_id", "content")
    )
    items_df = grouped_by_item.agg(
        min_by("words", "field").alias("words"),
        max_by("words", "field").alias("answer"),
    )
    with_length_df = items_df.filter("size(words) > 0").withColumn(
        "length", expr(f"int(ceil(size(words) / ceil(size(words) / {SECTION_WORDS})))")
    )
    section_col = expr(
        "explode(transform(sequence(1, size(words), length), start -> slice(words, start, length)))"
    )
    return with_length_df.select(
        "item_id", section_col.alias("words"), "answer"
    ).distinct()


def _find_matches(
    docs: DataFrame, sections: DataFrame, idf: np.ndarray, rules: LeakRules
) -> DataFrame | None:
    spark = docs.sparkSession
    sections_table = sections.toArrow()
    if not sections_table.num_rows:
        return None
    term_ids = np.unique(
        hashes_to_term_ids(_as_words(sections_table["words"].combine_chunks()).hashes)
    )
    block_broadcast = spark.sparkContext.broadcast(
        (sections_table, fit_latent_space(sections, term_ids, idf, rules.dimensions))
    )
    match_udf = make_text_udf(
        spark, lambda: _Matcher(*block_broadcast.value, rules), _MATCHES_SCHEMA
    )
    try:
        matches_df = docs.select(
            *document_key(), "doc_id", match_udf("text").alias("matches")
        )
        return materialize(
            matches_df.select(*DOC_KEY, "doc_id", inline("matches")).distinct()
        )
    finally:
        block_broadcast.destroy()


def _as_words(hash_lists: pa.ListArray) -> Words:
    offsets = np.append(
        0, np.cumsum(pc.list_value_length(hash_lists).to_numpy(), dtype=np.int64)
    )
    return Words(hash_lists.flatten().to_numpy().view(np.uint64), offsets)
