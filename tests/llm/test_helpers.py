import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from curbstar.llm.sums import sum_partition_arrays
from curbstar.llm.tasks import vectorize_text_function, slice_by_size, make_text_udf
from curbstar.llm.words import hash_words

FRAGMENTS = ["a", "b", "é", "\0", " ", "\n", "\x0b", "\x1c", "abcdefgh" * 2]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_words_and_hashes_map_one_to_one(texts):
    hashed_words = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [text.encode().split() for text in texts]
    assert hashed_words.counts.tolist() == list(map(len, expected))
    pairs = set(
        zip(
            hashed_words.hashes.tolist(),
            (word for words in expected for word in words),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


def test_slice_by_size_covers_all_rows_and_isolates_oversized_row():
    assert list(slice_by_size(np.array([2, 3, 0, 9, 1, 1]), 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_sums_arrays_across_partitions(spark):
    def compute_histogram(batches):
        counts = (
            np.bincount(batch["id"].to_numpy() % 40_000, minlength=60_000)
            for batch in batches
        )
        return sum(counts, np.zeros(60_000))

    total = sum_partition_arrays(
        spark.range(0, 80_000, numPartitions=5), compute_histogram, 3, 20_000
    )
    assert [set(row) for row in total] == [{2}, {2}, {0}]


def test_text_udf_decodes_invalid_utf8_as_replacement_characters(spark):
    # Synthetic corrupt text: 0xFF is not valid UTF-8.
    corrupt_df = spark.range(1).select(unhex(lit("61FF")).cast("string").alias("text"))
    ascii_udf = make_text_udf(spark, lambda: vectorize_text_function(ascii), "string")
    assert corrupt_df.select(ascii_udf("text")).first()[0] == ascii(
        "a\N{REPLACEMENT CHARACTER}"
    )
