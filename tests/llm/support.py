"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = [
    *"row result doc_rank text_hash fingerprint first line lines count copies kept word token_ids matches".split(),
    *"path found start end parts held_out _salt a.b".split(),
    "two words",
]

_SYLLABLES = "an be da el fo gi ha in ka lo mu ne or pa ri so tu ve".split()
_COMMON_WORDS = "the of and to a in is it".split()


def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def sample_rows(table: str) -> list[dict]:
    return pq.read_table(f"{sample_folder()}/{table}.parquet").to_pylist()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words: about a third are stop words and the rest are synthetic."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 1 / 3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))
