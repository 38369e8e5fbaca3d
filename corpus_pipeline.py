"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains `labels` and `benchmark`. All stages but the last preserve their input columns, regardless
of name, and all return an empty DataFrame for empty input. See `cartlake.llm.rows` for how null IDs
and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.llm.bpe import encode_documents
from cartlake.llm.decontamination import drop_contaminated
from cartlake.llm.line_dedup import drop_repeated_lines
from cartlake.llm.quality import drop_low_quality, fit_quality_model
from cartlake.llm.queries import (
    get_default_tokenizer_path,
    read_corpus_table,
    compute_token_digests,
)
from cartlake.llm.simhash import drop_near_duplicates
from cartlake.llm.steps import run_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or rejected by the quality model."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left with no words."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs per document (none for null text), with digests of IDs and decoded text."""
    texts = docs.select("doc_id", "text")
    return compute_token_digests(
        encode_documents(texts, get_default_tokenizer_path(), decode=True), "token_ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_quotes),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return run_stages(docs, [stage for _, stage in STAGES], sf_dir)
