"""Tests for the CLI, run in the shared test Spark session."""

import pytest
from pyspark.errors import AnalysisException

from cartlake.cli import main
from cartlake.plans.trusted.wide import store_wide_table
from cartlake.registry import all_jobs
from tests.support import assert_matches_statement, query, collect_sorted


def test_list_describes_every_job(capsys):
    main(["list"])
    summaries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(all_jobs())
    assert all(summary.endswith(".") for summary in summaries.values())


def test_run_writes_result_and_preserves_existing_files(spark, awkward_dir, tmp_path):
    existing_file = tmp_path / "notes.txt"
    result_path = str(tmp_path / "result")
    existing_file.touch()
    main(
        [
            "run",
            "trusted_reports",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--result",
            result_path,
        ]
    )
    assert_matches_statement(
        spark.read.parquet(result_path), "trusted_reports", awkward_dir
    )
    assert "estado_shestp" in spark.read.parquet(str(tmp_path / "trusted")).columns
    assert existing_file.exists()


@pytest.mark.usefixtures("spark")
def test_result_does_not_overwrite_existing_directory(awkward_dir, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["run", "top_campaigns", awkward_dir, "--result", str(tmp_path)])


def test_report_and_sql_read_stored_table_without_rebuild(spark, awkward_dir, tmp_path):
    reports_path = str(tmp_path / "reports")
    result_path = str(tmp_path / "answer")
    trusted_path = store_wide_table(spark, awkward_dir, str(tmp_path))
    main(["report", trusted_path, "--result", reports_path])
    assert_matches_statement(
        spark.read.parquet(reports_path), "trusted_reports", awkward_dir
    )

    paid_count_sql = 'SELECT count(1) AS n FROM sales WHERE ESTADO_SHESTP == "Pago"'
    main(
        [
            "sql",
            trusted_path,
            paid_count_sql,
            "--view",
            "sales",
            "--result",
            result_path,
        ]
    )
    expected = query(awkward_dir, "SELECT count(*) FROM carts WHERE paid")
    assert collect_sorted(spark.read.parquet(result_path)) == expected


@pytest.mark.usefixtures("spark")
def test_run_parses_typed_options_and_shows_result(awkward_dir, capsys):
    main(
        [
            "run",
            "daily_cart_forecast",
            awkward_dir,
            "--start",
            "2023-07-10",
            "--show",
            "500",
        ]
    )
    assert "2023-08-06" in capsys.readouterr().out


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "anywhere"])
