"""Compare each job with its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cartlake.registry import all_jobs
from cartlake.statements import list_statement_names
from tests.support import (
    make_constrained_session,
    diff_results,
    expected_rows,
    sample_dir,
    write_shop,
)

JOBS = all_jobs()
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def shop(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def data_dir(shop, awkward_dir, tmp_path_factory) -> str:
    if shop == "empty":
        return write_shop(tmp_path_factory.mktemp("empty"), {})
    return awkward_dir if shop == "awkward" else sample_dir("sf0.001")


@pytest.fixture(scope="module")
def results(request, spark, shop, data_dir) -> Iterator[dict[str, Future]]:
    """Yield a future per selected job. Jobs run concurrently, as planning dominates on small tables."""

    def run_job(name: str):
        session = (
            make_constrained_session(spark) if shop == "awkward" else spark.newSession()
        )
        return JOBS[name](session, data_dir).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in selected_tests)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        case["name"]: pool.submit(run_job, case["name"])
        for case in cases
        if case["shop"] == shop
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_and_matches_reference_sql(name, results, shop, data_dir):
    """Estimates and models have no reference SQL; their own test modules validate their results."""
    result = results[name].result()
    assert result.num_rows > 0 or shop != "awkward"
    if name in list_statement_names():
        assert diff_results(result, expected_rows(name, data_dir)) is None
