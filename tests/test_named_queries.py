"""Test every named query against realistic, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import expectations
from tests.plans import assert_scalable_plan, checking_writes
from tillsight.catalog import QUERIES


@pytest.fixture(scope="module")
def outcomes(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since queries on tiny tables mostly wait on Spark."""

    def validate_query(name: str, data_dir: str) -> None:
        result = QUERIES[name](spark, data_dir)
        assert_scalable_plan(result)
        expectations.assert_query_result(name, result, data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    with checking_writes():
        yield {
            (case["name"], case["data"]): pool.submit(
                validate_query, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_result(outcomes, name, data):
    outcomes[name, data].result()
