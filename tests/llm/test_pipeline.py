from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import prose, with_clashing_columns, words
from tests.support import to_multiset, create_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = prose(900, 40)


def documents(spark, texts):
    return create_dataframe(
        spark,
        [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in texts
        ],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture
def folder(spark, tmp_path):
    create_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_every_filter_and_preserves_clean_documents(
    spark, folder, byte_ranks
):
    clean_texts = {seed: prose(seed, 150) for seed in range(20)}
    boilerplate = prose(100, 12)
    long_doc_words = words(101, 300)
    clean_texts |= {
        20: f"{boilerplate}\n{prose(20, 150)}",
        21: " ".join(long_doc_words),
    }
    dirty_texts = {
        30: "spam and eggs " * 50,
        31: f"{prose(31, 150)}\n{boilerplate}",
        32: clean_texts[1],
        33: "\n".join(
            " ".join(long_doc_words[start : start + 100])
            for start in range(0, 300, 100)
        ),
        34: f"{prose(34, 80)} {BENCHMARK_ITEM} {prose(35, 80)}",
    }
    documents(spark, (clean_texts | dirty_texts).items()).write.parquet(
        f"{folder}/documents.parquet"
    )
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id: row.text for row in rows} == clean_texts | {31: prose(31, 150)}
    encode = byte_ranks.encoder()
    assert all(
        row.token_ids == encode(row.text) and row.n_tokens == len(row.token_ids)
        for row in rows
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_quality, [3, 3, None]),
        (corpus_pipeline.deduplicate_lines, [1, 2, 3, 3, None]),
        (corpus_pipeline.deduplicate_documents, [1, 3, None]),
        (corpus_pipeline.decontaminate, [1, 2, 3, 3, None]),
        (corpus_pipeline.encode, [1, 2, 3, 3, None]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, stage, kept):
    texts = [
        (1, None),
        (2, ""),
        (3, prose(3, 80)),
        (3, prose(3, 80)),
        (None, prose(4, 100_000)),
    ]
    docs_df = with_clashing_columns(documents(spark, texts))
    result_df = stage(spark, docs_df, folder)
    assert to_multiset(result_df, "doc_id") == Counter((doc_id,) for doc_id in kept)
    if stage is not corpus_pipeline.encode:
        assert result_df.dtypes == docs_df.dtypes
        assert to_multiset(result_df.drop("n_chars")) <= to_multiset(
            docs_df.drop("n_chars")
        )
    assert stage(spark, docs_df.limit(0), folder).isEmpty()
