"""Near-duplicate line removal using an exact set-similarity join (PPJoin; Xiao et al., WWW 2008).

1. Deduplicate lines with identical token sets, and count tokens to order them by ascending frequency.
2. Build an inverted index on each set's prefix tokens. Group the postings by token and drop those with no
   candidate match under the length, positional and signature filters. This prunes nearly all of them.
3. Join the remaining sets under the same filters and verify the pairs. One earlier match is enough to mark a line
   as a duplicate, so each line is first compared with the earliest few lines for each of its tokens, and only
   unresolved lines are compared with all of them. A large near-duplicate cluster therefore costs only a few
   pairs per member, and no match is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbstar.llm import line_sets
from curbstar.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    document_key,
    join_by_key,
    unpack_row,
)
from curbstar.llm.sums import SHARD_SCHEMA, sum_shards, to_shards
from curbstar.llm.tasks import (
    concat_ranges,
    ship_library,
    make_text_udf,
    slice_texts,
    sanitize_text,
    pad_to_schema,
)
from curbstar.operators.bloom import KeyBloomFilter
from curbstar.operators.joins import salted_join
from curbstar.operators.ranking import top_k_per_group
from curbstar.storage.locations import Location
from curbstar.storage.scratch import materialize, shuffles_released, temporary_folder

THRESHOLD = 0.8
# Number of earliest lines per token to compare against in each pass. A final pass compares against all lines.
LEADERS = (1, 16)

_LINE_POSITION = [*DOC_KEY, "line_no"]
_POSTINGS_PER_SLOT = 100_000
_TASK_GROUPS = 8
_POSTING_SCHEMA = "token int, line bigint, size int, rest int, " + ", ".join(
    f"{s} bigint" for s in line_sets.SIGNATURE
)


def remove_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Remove near-duplicate lines from ``text`` and list their zero-based line numbers in ``removed_lines``.

    A line is removed if the Jaccard similarity between its word set and that of any earlier line, removed or not,
    is at least ``threshold``. Lines are split on line feeds; words are ASCII-lowercased and compared by 64-bit hash.
    Lines are ordered by ``doc_id`` (nulls last, ties broken by text hash) and then by position in the document.

    Lines without words are preserved, as are null and empty texts. Rows with the same id and text are cleaned
    identically and all returned. Other columns are unchanged, but an existing ``removed_lines`` is overwritten.
    """
    return unpack_row(_clean_documents(docs, threshold))


def drop_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but keep the input schema and drop documents that lose all their words."""
    cleaned = _clean_documents(docs, threshold).where(
        (size("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return unpack_row(cleaned.drop("removed_lines"))


def find_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``DOC_KEY`` and sorted ``removed_lines`` for each document with a line similar to an earlier one."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    ship_library(spark)
    texts = docs.select(*document_key(), sanitize_text().alias("text"))
    with temporary_folder(spark) as scratch, shuffles_released(spark):
        positions, token_counts = _index_lines_and_count_tokens(texts, scratch)
        postings = materialize(
            _candidate_postings(texts, token_counts, exact_threshold), scratch
        )
        # Most lines have neither an exact duplicate nor a candidate match, so filter them out early.
        candidates = (
            positions.groupBy("line")
            .count()
            .where("count > 1")
            .select("line")
            .union(postings.select("line"))
        )
        positions = materialize(
            KeyBloomFilter(candidates, ["line"]).passing(positions), scratch
        )
        first_seen = materialize(
            positions.groupBy("line").agg(F.min(struct(_LINE_POSITION)).alias("first")),
            scratch,
        )
        postings = materialize(postings.join(first_seen, "line"), scratch)
        matched = _find_lines_with_earlier_match(
            postings,
            _load_token_sets(postings, docs, scratch),
            exact_threshold,
            scratch,
        )

        # Join on line position rather than set digest so that heavily duplicated lines do not become hot keys.
        duplicates = positions.join(
            first_seen.join(matched, "line", "left_anti").select("first.*"),
            _LINE_POSITION,
            "left_anti",
        )
        return materialize(
            duplicates.groupBy(DOC_KEY).agg(
                sort_array(collect_set("line_no")).alias("removed_lines")
            )
        )


def _clean_documents(docs: DataFrame, threshold: float) -> DataFrame:
    """Return each input ``row`` with its cleaned ``text`` and ``removed_lines``."""
    joined = join_by_key(docs, find_repeated_lines(docs, threshold), "left")
    with_lines = joined.withColumn(
        "lines", when(isnotnull("removed_lines"), split("row.text", "\n"))
    )
    kept_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed_lines), number -> lines[number])"
    )
    return with_lines.select(
        "row",
        when(isnull("lines"), col("row.text"))
        .otherwise(array_join(kept_lines, "\n"))
        .alias("text"),
        coalesce("removed_lines", array().cast("array<int>")).alias("removed_lines"),
    )


def _iter_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split documents into lines and yield size-bounded batches with the ``_LINE_POSITION`` and ``text`` columns."""
    for docs in (
        batch[rows] for batch in batches for rows in slice_texts(batch["text"])
    ):
        doc_lines = pc.split_pattern(docs["text"], "\n")
        line_counts = pc.list_value_length(doc_lines).to_numpy()
        lines = docs.select(DOC_KEY).take(
            np.repeat(np.arange(len(line_counts)), line_counts)
        )
        lines = lines.append_column(
            "line_no", pa.array(concat_ranges(0, line_counts), pa.int32())
        )
        lines = lines.append_column("text", doc_lines.flatten())
        yield from (lines[rows] for rows in slice_texts(lines["text"]))


def _index_lines_and_count_tokens(
    texts: DataFrame, scratch: Location
) -> tuple[DataFrame, np.ndarray]:
    """Compute each line's position and token-set digest (``line``), plus the token counts, in a single pass."""
    schema = StructType.fromDDL(
        f"doc_rank bigint, text_hash bigint, line_no int, line bigint, {SHARD_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**line_sets.BUCKET_BITS, np.int64)
        for lines in _iter_line_batches(batches):
            sets = line_sets.build_line_sets(lines["text"])
            np.add.at(counts, line_sets.token_buckets(sets.tokens), 1)
            positions = (
                lines.select(_LINE_POSITION)
                .take(sets.lines)
                .append_column("line", pa.array(sets.digests()))
            )
            yield pad_to_schema(positions, arrow_schema)
        yield pad_to_schema(to_shards(counts), arrow_schema)

    indexed = materialize(texts.mapInArrow(index_partition, schema), scratch)
    counts = sum_shards(
        indexed.where("shard IS NOT NULL").drop(*_LINE_POSITION, "line"),
        2**line_sets.BUCKET_BITS,
    )
    return indexed.where("line IS NOT NULL").select(*_LINE_POSITION, "line"), counts


def _candidate_postings(
    texts: DataFrame, token_counts: np.ndarray, threshold: Fraction
) -> DataFrame:
    freq_classes = texts.sparkSession.sparkContext.broadcast(
        line_sets.frequency_classes(token_counts)
    )
    num_slots = (
        1 + int(token_counts.sum() * max(1 - threshold, 0.1)) // _POSTINGS_PER_SLOT
    )

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _iter_line_batches(batches):
            postings = line_sets.build_prefix_postings(
                line_sets.build_line_sets(lines["text"], freq_classes.value), threshold
            )
            yield line_sets.pack_by_slot(postings, num_slots)

    def filter_slot(slot_rows: pa.Table) -> pa.Table:
        postings = np.frombuffer(
            b"".join(slot_rows["postings"].to_pylist()), line_sets.POSTING
        )
        candidates = line_sets.filter_candidate_postings(postings, threshold)
        return pa.table(
            {
                name: candidates[name].copy()
                for name in ("token", "line", "size", "rest", *line_sets.SIGNATURE)
            }
        )

    packed = texts.mapInArrow(build_postings, "slot bigint, postings binary")
    return packed.groupBy("slot").applyInArrow(filter_slot, _POSTING_SCHEMA).distinct()


def _load_token_sets(
    postings: DataFrame, docs: DataFrame, scratch: Location
) -> DataFrame:
    """Load the full token set (``tokens``) for each ``line`` in ``postings`` from its first occurrence."""

    def tokenise_lines(lines: pa.Array) -> pa.Array:
        sets = line_sets.build_line_sets(lines)
        return pa.ListArray.from_arrays(
            np.append(sets.starts, len(sets.tokens)), sets.tokens.view(np.int64)
        )

    first_seen = materialize(postings.select("line", "first.*").distinct(), scratch)
    texts = KeyBloomFilter(first_seen, DOC_KEY).passing(
        docs.select(*document_key(), "text")
    )
    lines = texts.select(
        *DOC_KEY, posexplode(split(sanitize_text(), "\n")).alias("line_no", "text")
    )
    line_texts = (
        KeyBloomFilter(first_seen, _LINE_POSITION)
        .passing(lines)
        .distinct()
        .join(first_seen, _LINE_POSITION)
    )
    tokenise_udf = make_text_udf(
        texts.sparkSession, lambda: tokenise_lines, "array<bigint>"
    )
    return materialize(
        line_texts.select("line", tokenise_udf("text").alias("tokens")), scratch
    )


def _find_lines_with_earlier_match(
    postings: DataFrame, token_sets: DataFrame, threshold: Fraction, scratch: Location
) -> DataFrame:
    """Return each ``line`` whose token set is similar to a different set that first occurs earlier."""
    pending = postings
    candidates = postings
    matches = []
    for k in LEADERS:
        # Take k + 1 because only the top k precede the next line, so this pass fully checks that posting too.
        prefiltered = (
            candidates if k == 1 else _limit_postings_per_token(candidates, k + 1)
        )
        earliest = materialize(
            top_k_per_group(prefiltered, ["token"], ["first"], k + 1), scratch
        )
        pairs = salted_join(
            pending, _prefix_other_columns(earliest.where(col("place") <= k)), ["token"]
        )
        matches.append(_verified(pairs, token_sets, threshold, scratch))
        pending = pending.join(matches[-1], "line", "left_anti").join(
            earliest, ["token", "line"], "left_anti"
        )
        pending = materialize(pending, scratch)
        if pending.isEmpty():
            break
        candidates = KeyBloomFilter(pending, ["token"]).passing(postings)
    else:
        matches.append(
            _verified(
                salted_join(_prefix_other_columns(candidates), pending, ["token"]),
                token_sets,
                threshold,
                scratch,
            )
        )
    return reduce(DataFrame.union, matches)


def _limit_postings_per_token(postings: DataFrame, limit: int) -> DataFrame:
    """Keep the earliest ``limit`` postings per token and task group, so no task receives all of a hot token's rows."""
    grouped = postings.withColumn("task_group", spark_partition_id() % _TASK_GROUPS)
    return top_k_per_group(grouped, ["token", "task_group"], ["first"], limit).select(
        postings.columns
    )


def _verified(
    pairs: DataFrame, token_sets: DataFrame, threshold: Fraction, scratch: Location
) -> DataFrame:
    """Return each ``line`` paired with an earlier line that passes the filters and the exact similarity check."""
    overlap_ratio = threshold / (1 + threshold)

    def overlap_predicate(overlap: str) -> str:
        return f"{overlap} * {overlap_ratio.denominator}L >= (size + other_size) * {overlap_ratio.numerator}L"

    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in line_sets.SIGNATURE
    )
    max_overlap = (
        f"least(rest, other_rest, (size + other_size - ({hamming_distance})) div 2)"
    )
    candidates = pairs.where(
        f"other_first < first AND {overlap_predicate(max_overlap)}"
    )
    candidates = materialize(
        candidates.select("line", "size", "other_line", "other_size").distinct(),
        scratch,
    )
    joined = candidates
    for sets, join_key in (
        (_prefix_other_columns(token_sets), "other_line"),
        (token_sets, "line"),
    ):
        filtered_sets = KeyBloomFilter(candidates, [join_key]).passing(sets)
        joined = salted_join(
            joined,
            filtered_sets,
            [join_key],
            key_source=candidates,
            spread_by=["line", "other_line"],
        )
    matches = joined.where(
        overlap_predicate("size(array_intersect(tokens, other_tokens))")
    )
    return materialize(matches.select("line").distinct(), scratch)


def _prefix_other_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name != "token"}
    )
