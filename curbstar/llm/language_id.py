"""Language identification with a byte-level bidirectional RNN (based on Kocmi and Bojar, EACL 2017).

Each text is lowercased and split into consecutive windows. The network predicts language probabilities for each
byte, which are averaged over the whole document. Windows are independent, so they can be batched across texts
and memory usage does not depend on text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from curbstar.llm.corpus import with_struct_fields
from curbstar.llm.gru import PADDING, BiGRU, train
from curbstar.llm.tasks import concat_ranges, make_text_udf, sanitize_text
from curbstar.llm.words import raw_bytes
from curbstar.operators.joins import lookup_join
from curbstar.storage.locations import Location
from curbstar.storage.scratch import materialize, temporary_folder

UNDETERMINED = "und"
WINDOW_BYTES = 64

_LETTER = r"\p{L}"
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and limits on the training sample.

    One excerpt of ``excerpt_chars`` is sampled from each of about ``texts_per_language`` distinct texts per
    language, up to ``max_texts`` in total. Texts and excerpts are selected by hash, so training is reproducible.
    """

    texts_per_language: int = 1000
    max_texts: int = 20_000
    excerpt_chars: int = 1024
    units: int = 16
    steps: int = 300
    windows_per_step: int = 64
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier and its language labels, in class order."""

    languages: list[str]
    network: BiGRU

    def label_bytes(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of per-window text indices and (position, language, window) probabilities, zero for padding."""
        data, offsets = raw_bytes(pc.utf8_lower(texts))
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(0, window_counts)
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _extract_windows(
                data, starts[batch_slice], offsets[text_indices[batch_slice] + 1]
            )
            yield text_indices[batch_slice], self.network.probabilities(windows) * (
                windows != PADDING
            )[:, None]

    def identify(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Return the most likely language and its probability for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        probability_sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, probabilities in self.label_bytes(texts):
            np.add.at(probability_sums, text_indices, probabilities.sum(axis=0).T)
        return [
            (
                (self.languages[sums.argmax()], sums.max() / sums.sum())
                if has_letter
                else (UNDETERMINED, 0.0)
            )
            for sums, has_letter in zip(
                probability_sums,
                pc.match_substring_regex(texts, _LETTER).to_pylist(),
                strict=True,
            )
        ]


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on distinct (``text``, ``lang``) pairs, ignoring rows with a null language or no letters."""
    with temporary_folder(labelled_df.sparkSession) as scratch_dir:
        sample = _sample_excerpts(labelled_df, config, scratch_dir).toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    rng = np.random.default_rng(config.seed)
    network = BiGRU.untrained(config.units, len(languages), rng)
    if len(languages) > 1:
        labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
        batches = _generate_batches(
            sample["excerpt"].combine_chunks(), labels, config.windows_per_step, rng
        )
        train(network, batches, config.steps, config.rate)
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, using the full text as the only input.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Rows are scored independently, so duplicates get the same result.
    """
    identify_udf = make_text_udf(
        docs.sparkSession, lambda: model.identify, "lang_pred string, score double"
    )
    return with_struct_fields(docs, identify_udf("text"))


def _sample_excerpts(
    labelled_df: DataFrame, config: TrainingConfig, scratch_dir: Location
) -> DataFrame:
    """Sample excerpts with their ``lang``. Sampling runs on hashes so that only the selected texts are shuffled."""
    texts_df = labelled_df.select(
        "lang", sanitize_text().alias("text"), xxhash64("text").alias("draw")
    )
    texts_df = texts_df.filter(isnotnull("lang") & col("text").rlike(_LETTER))
    hashes_df = materialize(texts_df.select("lang", "draw").distinct(), scratch_dir)
    hashes_df = lookup_join(
        hashes_df, materialize(hashes_df.groupBy("lang").count(), scratch_dir), ["lang"]
    )
    # Hashes are uniformly distributed, so a text's rank within its language can be estimated without a sort.
    hashes_df = hashes_df.withColumn(
        "place", (col("draw") / 2.0**64 + 0.5) * col("count")
    )
    hashes_df = hashes_df.filter(col("place") <= config.texts_per_language).orderBy(
        "place", "lang"
    )
    sampled_df = texts_df.join(
        broadcast(hashes_df.limit(config.max_texts)), ["lang", "draw"]
    )
    start_col = 1 + pmod(
        "draw", greatest(length("text") - config.excerpt_chars + 1, lit(1))
    ).cast("int")
    excerpts_df = sampled_df.select(
        "lang",
        "draw",
        substring("text", start_col, config.excerpt_chars).alias("excerpt"),
    )
    return excerpts_df.distinct().orderBy("lang", "draw")


def _generate_batches(
    excerpts: pa.Array, labels: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random (windows, labels) batches. Windows that overrun an excerpt are padded, like a text's last window."""
    data, offsets = raw_bytes(pc.utf8_lower(excerpts))
    while True:
        excerpt_indices = rng.integers(len(labels), size=batch_size)
        starts = rng.integers(offsets[excerpt_indices], offsets[excerpt_indices + 1])
        yield _extract_windows(data, starts, offsets[excerpt_indices + 1]), labels[
            excerpt_indices
        ]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
