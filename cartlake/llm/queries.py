"""Queries that run each operator with its production settings on a table in a data directory.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `conversations`, each stored
as `<table>.parquet`. Large outputs are reported as digests so that runs can be compared.
"""

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, length, lit, sha2, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.llm.batches import SLICE_ROWS
from cartlake.llm.bpe import encode_documents
from cartlake.llm.chat import format_conversations, parse_tagged, unescape
from cartlake.llm.decontamination import mark_contamination
from cartlake.llm.html_text import extract_main_text, fit_weights
from cartlake.llm.licenses import scan_licenses
from cartlake.llm.line_dedup import dedup_lines
from cartlake.llm.quality import fit_quality_model, score_quality
from cartlake.llm.rows import text_or_empty
from cartlake.llm.sharding import write_shards
from cartlake.llm.simhash import find_near_duplicate_groups
from cartlake.llm.substring_dedup import dedup_substrings
from cartlake.sources.scratch import resolve_output_dir

TOKENIZER_FILE = "word_bpe_49k.json"
# Per-record storage overhead: an id and a length field.
RECORD_HEADER_BYTES = 16

_CHAT_DIGESTS_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer_path() -> str:
    """Return the path of the production vocabulary file under `TOKENIZER_DIR`."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report the removals."""
    return dedup_lines(_read_texts(spark, data_dir))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words and report removal counts per document."""
    return dedup_substrings(_read_texts(spark, data_dir))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 40
) -> DataFrame:
    """Write all documents as shuffled shards and return a manifest built from the output files."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = write_shards(
        docs, f"{resolve_output_dir(spark, output_dir, 'shards')}/documents", shards
    )
    text_bytes = text_or_empty().cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model and return each document's base counts, score and filter result."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("text")


def compute_token_digests(encoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's token count, token id and decoded text digests, and `extra_cols`."""
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    path = tokenizer_path or get_default_tokenizer_path()
    return compute_token_digests(
        encode_documents(_read_texts(spark, data_dir), path, decode=True)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_weights(pages))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, with their locations and restrictiveness."""
    label_cols = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    findings = scan_licenses(_read_texts(spark, data_dir)).withColumns(label_cols)
    expressions = array_join("expressions", "; ").alias("expressions")
    return findings.select(*findings.drop("expressions").columns, expressions)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        rewrites_history |= part["rewrites_history"]
        for role, text in parse_tagged(formatted):
            n_turns += 1
            turns_hasher.update(f"{role}\n{text}\n".encode())
        for span in part["spans"] or ():
            if span["in_loss"]:
                text = unescape(formatted[span["text_start"] : span["text_end"]])
                loss_chars += len(text)
                loss_hasher.update(text.encode())
    digests = (turns_hasher.hexdigest(), loss_chars, loss_hasher.hexdigest())
    return conv_id, n_turns, *digests, formatted_chars, rewrites_history


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, hashing its turns and the text included in the loss.

    Digests are order-sensitive, so each conversation's parts are streamed in order.
    """
    schema = StructType.fromDDL(_CHAT_DIGESTS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
        rows = (
            _digest_conversation(*group)
            for group in groupby(parts, lambda x: x["conv_id"])
        )
        while chunk := list(islice(rows, SLICE_ROWS)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return format_conversations(turns, parts_in_order=True).mapInArrow(
        digest_batches, schema
    )
