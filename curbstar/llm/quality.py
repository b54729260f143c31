"""Document quality filtering based on tokeniser fertility.

Public vocabularies are trained on ordinary prose, so lists, markup, all-caps text and noise tokenise differently:
into shorter tokens, byte fallbacks or a few heavily repeated tokens. Typical values vary by language, so tolerance
bands are fitted per language, or per script when the language is unknown. Each band is centred on the corpus median
and is wider for short texts, whose metrics have higher variance.

The bands are fitted on a corpus that includes the low-quality text they should reject. To keep the fit robust,
near-duplicates count once, large sources are downweighted, and each group's outliers are trimmed before the final fit.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    percentile,
    sqrt,
    struct,
    when,
    xxhash64,
)

from curbstar.llm.corpus import DOC_KEY, document_key, anti_join_by_key
from curbstar.llm.tasks import vectorize_text_function, make_text_udf
from curbstar.llm.text_measures import MEASURES_SCHEMA, TextMeasurer
from curbstar.llm.vocabularies import ByteRanks, PieceModel
from curbstar.operators.joins import lookup_join
from curbstar.storage.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Half-width of a band, in standard deviations.
BAND_WIDTH = 5.0
# Minimum per-word standard deviation for each metric that has a band.
# This prevents the bands of a small or uniform group from collapsing to its median.
MIN_SPREADS = {
    "chars_per_token": 0.5,
    "byte_fallback_share": 0.15,
    "token_entropy": 0.12,
}

# Word count at which metric variance levels off, and the number of atypical words tolerated in any text.
_STEADY_WORDS, _ODD_WORDS = 500, 5
_NORMAL_IQR = 1.349
# Cap on the IQR, as a multiple of the distance from the median to the nearer quartile (2 for a symmetric group).
# Low-quality text skewing the other quartile cannot raise it, but a high-variance language still gets a wide band.
_MAX_IQR = 2.5
# Outlier trimming: the cutoff in standard deviations, and the number of passes.
_BULK_WIDTH, _BULK_PASSES = 3.0, 2
# Cap a source's weight at the larger of this share of its group's clusters and this multiple of the mean source size.
_MAX_SOURCE_SHARE, _MAX_AVERAGE_SOURCES = 0.25, 2
# Weights are scaled up because percentile frequencies must be integers.
_FULL_WEIGHT = 1000


def compute_quality_metrics(
    docs: DataFrame, piece_model: PieceModel, byte_ranks: ByteRanks
) -> DataFrame:
    """Compute and materialize the quality metrics for each row.

    Returns ``DOC_KEY``, ``doc_id``, ``source_hash``, the ``MEASURES_SCHEMA`` fields, ``band_group`` and ``base_failed``.
    """
    metrics_udf = make_text_udf(
        docs.sparkSession,
        lambda: vectorize_text_function(TextMeasurer(piece_model, byte_ranks)),
        MEASURES_SCHEMA,
    )
    lang = _column_or_null(docs, "lang")
    source = _column_or_null(docs, "source")
    source_hash = when(source.isNotNull(), xxhash64(source)).alias("source_hash")
    metrics = docs.select(
        *document_key(),
        "doc_id",
        source_hash,
        lang.alias("lang"),
        metrics_udf("text").alias("measures"),
    )
    band_group = coalesce("lang", "measures.script").alias("band_group")
    metrics = metrics.select(
        *DOC_KEY, "doc_id", "source_hash", "measures.*", band_group
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return materialize(metrics.withColumn("base_failed", base_failed))


def fit_quality_bands(metrics: DataFrame) -> DataFrame:
    """Fit each metric's median (``middle``) and ``spread`` per ``band_group`` on texts that pass the base rules.

    The bands follow the majority of a group, so normal texts must account for well over half of its weight.
    """
    clusters = _aggregate_near_duplicates(
        metrics.filter("NOT base_failed AND band_group IS NOT NULL")
    )
    bands = _compute_bands(clusters)
    for _ in range(_BULK_PASSES):
        bands = _compute_bands(
            lookup_join(clusters, bands, ["band_group"], "left").filter(
                _inside_bands(_BULK_WIDTH)
            )
        )
    return bands


def apply_quality_rules(
    metrics: DataFrame, bands: DataFrame, band_width: float = BAND_WIDTH
) -> DataFrame:
    """Add a ``kept`` flag that is true when the base rules pass and every metric is within its band (inclusive)."""
    passes_rules = when(col("base_failed"), False).otherwise(_inside_bands(band_width))
    return lookup_join(metrics, bands, ["band_group"], "left").select(
        *metrics.columns, passes_rules.alias("kept")
    )


def assess_quality(
    docs: DataFrame,
    piece_model: PieceModel,
    byte_ranks: ByteRanks,
    band_width: float = BAND_WIDTH,
) -> DataFrame:
    """Compute quality metrics for every row and check them against bands fitted on the same corpus.

    A null or empty text has zero counts and null fertility, and fails the base rules. Texts are not truncated.
    A null or missing ``lang`` falls back to the script. Exact and near-duplicates are all returned, but count once
    when fitting bands. A large ``source`` is downweighted; rows with a null or missing ``source`` are not.
    Null ids stay null, and other columns are ignored.
    """
    metrics = compute_quality_metrics(docs, piece_model, byte_ranks)
    return apply_quality_rules(metrics, fit_quality_bands(metrics), band_width)


def drop_low_quality(
    docs: DataFrame,
    piece_model: PieceModel,
    byte_ranks: ByteRanks,
    band_width: float = BAND_WIDTH,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with their columns unchanged.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    return anti_join_by_key(
        docs,
        assess_quality(docs, piece_model, byte_ranks, band_width).filter("NOT kept"),
    )


def _column_or_null(docs: DataFrame, name: str) -> Column:
    return (col(name) if name in docs.columns else lit(None)).cast("string")


def _aggregate_near_duplicates(metrics: DataFrame) -> DataFrame:
    """Average the metrics per near-duplicate cluster and add a ``weight`` that is reduced for large sources."""
    means = (avg(name).alias(name) for name in ("n_words", *MIN_SPREADS))
    clusters = materialize(
        metrics.groupBy("band_group", "family").agg(
            F.min("source_hash").alias("source_hash"), *means
        )
    )
    source_key = ["band_group", "source_hash"]
    source_sizes = clusters.groupBy(source_key).count()
    limit = greatest(
        _MAX_SOURCE_SHARE * F.sum("count"), _MAX_AVERAGE_SOURCES * avg("count")
    )
    limits = materialize(source_sizes.groupBy("band_group").agg(limit.alias("most")))
    large_sources = lookup_join(source_sizes, limits, ["band_group"]).filter(
        "source_hash IS NOT NULL AND count > most"
    )
    weights = materialize(
        large_sources.select(
            *source_key, ceil(_FULL_WEIGHT * col("most") / col("count")).alias("weight")
        )
    )
    return lookup_join(clusters, weights, source_key, "left").fillna(
        _FULL_WEIGHT, "weight"
    )


def _compute_bands(clusters: DataFrame) -> DataFrame:
    """Compute each metric's weighted median and clamped spread per ``band_group``."""

    def weighted_quantiles(value: Column, probabilities: float | list[float]) -> Column:
        # Rounding limits cardinality, which bounds the memory used by an exact percentile.
        return percentile(F.round(value, 3), probabilities, col("weight"))

    def build_band(metric: str) -> Column:
        q1, median, q3 = (
            weighted_quantiles(col(metric), [0.25, 0.5, 0.75])[i] for i in range(3)
        )
        max_iqr = _MAX_IQR * least(median - q1, q3 - median)
        stddev = least(q3 - q1, max_iqr) / _NORMAL_IQR
        spread = greatest(
            stddev / weighted_quantiles(_length_noise_scale(), 0.5),
            lit(MIN_SPREADS[metric]),
        )
        return struct(median.alias("middle"), spread.alias("spread")).alias(
            f"{metric}_band"
        )

    return materialize(
        clusters.groupBy("band_group").agg(*map(build_band, MIN_SPREADS))
    )


def _inside_bands(width: float) -> Column:
    def is_within_band(metric: str) -> Column:
        band = col(f"{metric}_band")
        return band.isNull() | (
            F.abs(col(metric) - band["middle"])
            <= width * band["spread"] * _length_noise_scale()
        )

    return reduce(and_, map(is_within_band, MIN_SPREADS))


def _length_noise_scale() -> Column:
    """Return a metric's standard deviation for a text of ``n_words``, relative to the per-word standard deviation."""
    num_words = greatest("n_words", lit(1))
    return sqrt(1 / _STEADY_WORDS + 1 / num_words + (_ODD_WORDS / num_words) ** 2)
