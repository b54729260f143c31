"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and tokenise.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables, and processes the
full output of the previous stage. All stages except the last preserve the input columns, regardless of their
names. Empty input produces empty output, and there is no limit on text length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from curbstar.llm import bpe, decontamination, line_dedup, quality, simhash
from curbstar.llm.corpus import read_table
from curbstar.llm.vocabularies import ByteRanks, PieceModel
from curbstar.storage.scratch import materialize, temporary_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates are treated alike."""
    return quality.drop_low_quality(docs, PieceModel.load(), ByteRanks.load())


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, drop documents left with no words, and update ``n_chars``.

    Null and empty texts pass through unchanged. Duplicate rows get the same result, and null ids sort last.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded ``text`` per row, treating null text as empty."""
    vocabulary = ByteRanks.load()
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        bpe.decode_tokens(spark, "token_ids", vocabulary).cast("string").alias("text"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(final_stage(spark, docs, sf_dir))
