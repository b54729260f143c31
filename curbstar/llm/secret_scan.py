"""Scan documents for credentials, using a random forest to filter out false positives.

High-recall patterns also match hashes, identifiers and placeholders. The classifier is trained on manually
labelled findings, using each candidate's length, character transitions and dictionary coverage, along with
its path and context words. Results contain only offsets, never the secrets themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    array_distinct,
    arrow_udf,
    col,
    desc,
    explode,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from curbstar.llm.secret_candidates import (
    MEASURES,
    NAME_WORD,
    CandidateFeatureExtractor,
    find_candidates,
)
from curbstar.llm.tasks import (
    vectorize_text_function,
    ship_library,
    make_text_udf,
    sanitize_text,
)
from curbstar.storage.scratch import materialize, temporary_folder

MAX_FINDINGS = 10_000
MIN_PROBABILITY = 0.5

_TREES, _MAX_DEPTH = 40, 12
_NEIGHBOUR_WORDS = 128
_PATH_WORDS = 32
_DICTIONARY_WORDS = 20_000
_MIN_DICTIONARY_LETTERS = 4
_MIN_DICTIONARY_FINDINGS = 3
_EXCERPT_MARGIN = 200
_TRAINING_TASKS = 8
_FEATURES_SCHEMA = "measures array<double>, neighbours array<string>"


@dataclass(frozen=True)
class SecretModel:
    """A fitted dictionary and random forest. If ``forest`` is None, every candidate is classified as a secret."""

    dictionary: list[str]
    forest: PipelineModel | None


def fit_secret_model(
    findings: DataFrame, max_findings: int = MAX_FINDINGS, seed: int = 0
) -> SecretModel:
    """Train on rows with ``path``, ``text``, span offsets ``start`` and ``end``, and an ``is_secret`` label.

    Samples up to ``max_findings`` distinct findings by hash and builds the dictionary from words that recur in
    them and their context. Findings with a null label or an invalid span are ignored. Unless the sample contains
    both classes, training is skipped and the model has no forest.
    """
    spark = findings.sparkSession
    ship_library(spark)
    with temporary_folder(spark) as scratch:
        sample = materialize(
            _sample_by_hash(_extract_excerpts(findings), max_findings), scratch
        )
        if sample.select("label").distinct().count() < 2:
            return SecretModel([], None)
        dictionary = _dictionary(sample)
        arrow_type = to_arrow_type(DataType.fromDDL(_FEATURES_SCHEMA))

        def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = CandidateFeatureExtractor(dictionary)
            return (
                pa.array([extractor(**row) for row in batch.to_pylist()], arrow_type)
                for batch in batches
            )

        features_col = arrow_udf(extract_features, _FEATURES_SCHEMA)(
            struct("text", "start", "end")
        )
        features = sample.select("label", "path", features_col.alias("found")).select(
            "label", "path", "found.*"
        )
        # Fixed partitioning and row order keep the bootstrap samples deterministic across clusters and retries.
        training = materialize(features, scratch).repartition(
            _TRAINING_TASKS, "measures"
        )
        return SecretModel(
            dictionary,
            _build_pipeline(seed).fit(
                _prepare_model_inputs(training.sortWithinPartitions(training.columns))
            ),
        )


def scan_for_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``start``, ``end``, ``rule``, ``probability`` and ``is_secret``.

    Offsets are zero-based code point positions, with ``end`` exclusive. Texts are scanned in full; null and empty
    texts yield no candidates. A null path contributes no words, null ids are preserved, and duplicate rows produce
    duplicate findings. The ``min_probability`` threshold is inclusive. Other columns are ignored.
    """
    dictionary = model.dictionary

    def make_scanner():
        extractor = CandidateFeatureExtractor(dictionary)
        return vectorize_text_function(
            lambda text: [
                match._asdict() | extractor(text, *match[:2])
                for match in find_candidates(text)
            ]
        )

    scan_udf = make_text_udf(
        docs.sparkSession,
        make_scanner,
        f"array<struct<start int, end int, rule string, {_FEATURES_SCHEMA}>>",
    )
    candidates = docs.select(
        "doc_id", col(path_col).alias("path"), scan_udf("text").alias("found")
    )
    candidates = candidates.select("doc_id", "path", inline("found"))
    if model.forest is None:
        scored = candidates.withColumn("probability", lit(1.0))
    else:
        scored = model.forest.transform(_prepare_model_inputs(candidates))
        scored = scored.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    is_secret = (col("probability") >= min_probability).alias("is_secret")
    return scored.select("doc_id", "start", "end", "rule", "probability", is_secret)


def _extract_excerpts(findings: DataFrame) -> DataFrame:
    """Filter to valid findings and trim each text to its span plus a context margin."""
    valid_findings = findings.where(
        "is_secret IS NOT NULL AND 0 <= start AND start < `end` AND `end` <= length(text)"
    )
    offset = greatest(col("start") - _EXCERPT_MARGIN, lit(0)).cast("int")
    return valid_findings.select(
        col("is_secret").cast("double").alias("label"),
        "path",
        substring(
            sanitize_text(),
            offset + 1,
            col("end").cast("int") + _EXCERPT_MARGIN - offset,
        ).alias("text"),
        *((col(name) - offset).alias(name) for name in ("start", "end")),
    )


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the smallest hashes, shuffling only about twice that many."""
    row_hash = xxhash64(*df.columns)
    (distinct_count,) = df.agg(approx_count_distinct(row_hash)).first()
    return (
        df.where((row_hash / 2.0**64 + 0.5) * distinct_count <= 2 * max_rows)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def _split_identifier_words(column: str) -> Column:
    return transform(
        regexp_extract_all(sanitize_text(column), lit(NAME_WORD), 0), lower
    )


def _dictionary(sample: DataFrame) -> list[str]:
    words = sample.select(
        explode(array_distinct(_split_identifier_words("text"))).alias("word")
    )
    counts = (
        words.where(length("word") >= _MIN_DICTIONARY_LETTERS).groupBy("word").count()
    )
    frequent_words = counts.where(col("count") >= _MIN_DICTIONARY_FINDINGS).orderBy(
        desc("count"), "word"
    )
    return [row.word for row in frequent_words.limit(_DICTIONARY_WORDS).collect()]


def _prepare_model_inputs(candidates: DataFrame) -> DataFrame:
    measures = array_to_vector(col("measures")).alias(
        "vector", metadata={"ml_attr": {"num_attrs": len(MEASURES)}}
    )
    # Append an empty string to both word arrays because Spark ML rejects empty vocabularies.
    path_words, neighbours = (
        array_append(words, "")
        for words in (_split_identifier_words("path"), "neighbours")
    )
    return candidates.select(
        "*",
        measures,
        path_words.alias("path_words"),
        neighbours.alias("neighbour_words"),
    )


def _build_pipeline(seed: int) -> Pipeline:
    stages = [
        CountVectorizer(
            inputCol="neighbour_words",
            outputCol="has_neighbour",
            vocabSize=_NEIGHBOUR_WORDS,
            binary=True,
        ),
        CountVectorizer(
            inputCol="path_words",
            outputCol="has_path_word",
            vocabSize=_PATH_WORDS,
            binary=True,
        ),
        VectorAssembler(
            inputCols=["vector", "has_neighbour", "has_path_word"], outputCol="features"
        ),
        RandomForestClassifier(
            numTrees=_TREES,
            maxDepth=_MAX_DEPTH,
            featureSubsetStrategy="onethird",
            seed=seed,
        ),
    ]
    return Pipeline(stages=stages)
