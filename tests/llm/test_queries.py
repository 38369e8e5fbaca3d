"""Tests for the full-table queries and corpus pipeline on sample, synthetic and empty datasets."""

import html
import random
import re

import pytest

import corpus_pipeline
from cartlake.llm import queries
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    assert_matches_sql,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sample_dir, collect_sorted

NATIVE_QUERIES = [
    queries.deduplicated_lines,
    queries.shard_manifest,
    queries.benchmark_contamination,
    queries.quality_verdicts,
]
PYTHON_UDF_QUERIES = [
    queries.deduplicated_substrings,
    queries.simhash_components,
    queries.token_round_trip,
    queries.page_texts,
    queries.license_findings,
    corpus_pipeline.run,
]


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.benchmark_contamination, "benchmark_contamination"),
        (queries.quality_verdicts, "quality_base_counts"),
        (queries.license_findings, "license_phrase_places"),
    ],
)
def test_query_matches_reference_sql_on_sample_data(spark, query, name):
    assert_matches_sql(query(spark, sample_dir("sf0.001")), name, sample_dir("sf0.001"))


@pytest.mark.parametrize("query", NATIVE_QUERIES + PYTHON_UDF_QUERIES)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert records(query(spark, write_corpus(tmp_path))) == []


def test_page_texts_extracts_article_element_text(spark):
    data_dir = sample_dir("sf0.01")
    pages = records(queries.read_corpus_table(spark, data_dir, "pages"))
    texts = {
        row["page_id"]: row["text"]
        for row in records(queries.page_texts(spark, data_dir))
    }
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert texts[page["page_id"]] == "\n".join(filter(None, blocks))


def test_quality_filter_tokenizes_once_without_shuffle(spark, capsys):
    docs = queries.read_corpus_table(spark, sample_dir("sf0.001"), "documents")
    corpus_pipeline.filter_quality(spark, docs, sample_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Exchange|Python|Arrow|AS _table", plan)


def test_line_dedup_stage_runs_without_python_on_executors(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(
        tmp_path, documents=[(1, "a b c d"), (2, "a b c d e\nf"), (3, "f")]
    )
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    monkeypatch.setattr(
        spark.sparkContext, "pythonExec", str(tmp_path / "missing-python")
    )
    result = corpus_pipeline.remove_repeated_lines(spark, docs, data_dir)
    assert collect_sorted(result) == [(1, "a b c d"), (2, "f")]


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_text = generate_text(rng, 200)
    benchmark_text = generate_text(rng, 15)
    long_text = generate_text(rng, 3000)
    rewrapped_text = "\n".join(re.findall(r"(?:\S+ ?){1,100}", long_text))
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, f"{clean_text} more"),
        (3, long_text),
        (4, rewrapped_text),
        (5, f"{generate_text(rng, 60)} {benchmark_text}"),
        (None, generate_text(rng, 60)),
        *make_edge_case_documents(),
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, benchmark_text), (2, None)]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    expected_ids_by_stage = [{1, 2, 3, 4, 5}, {1, 3, 4, 5}, {1, 3, 5}, {1, 3}]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes
        assert_conflicting_columns_preserved(records(docs))
        assert {row["doc_id"] for row in records(docs)} == expected_ids | {9007, None}

    final_stage_rows = records(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    pipeline_rows = records(corpus_pipeline.run(spark, data_dir))
    assert len(final_stage_rows) == 4 and sorted(map(repr, final_stage_rows)) == sorted(
        map(repr, pipeline_rows)
    )
