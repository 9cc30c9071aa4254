"""Test queries against hand-computed results covering ties, nulls and boundary cases."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hazardgrid.plans.catalog import QUERIES
from tests.support import assert_same_rows, create_data_dir, collect_tuples
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a single small query leaves most cores idle."""

    def run_example(name, data_dir):
        return collect_tuples(
            QUERIES[name](spark, create_data_dir(data_dir, **EXAMPLES[name][0]))
        )

    selected = [item for item in request.session.items if item.module is request.module]
    names = [item.callspec.params["name"] for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
