"""Check that every job with a SQL equivalent matches DuckDB's result on the same tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starloom.crosscheck import load_crosscheck_sql
from starloom.jobs import JOBS
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    sample_folder,
    settings,
)

STATEMENTS = load_crosscheck_sql()


def compare_selected(spark, request, folder: str) -> dict[str, Future]:
    """Run the selected tests' comparisons concurrently, since small jobs leave most cores idle."""

    def compare(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, folder), folder, STATEMENTS[name])

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, name) for name in job_names}


@pytest.fixture(scope="module")
def sample_outcomes(spark, request):
    return compare_selected(spark, request, sample_folder("sf0.01"))


@pytest.fixture(scope="module")
def messy_outcomes(spark, request, messy_shop):
    with settings(spark, NO_BROADCAST):
        return compare_selected(spark, request, messy_shop)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_sample_data(sample_outcomes, name):
    sample_outcomes[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_messy_data_without_broadcasts(messy_outcomes, name):
    messy_outcomes[name].result()
