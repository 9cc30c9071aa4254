"""Run every named query on sample, edge-case and empty tables, comparing with any reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from hazardgrid.plans import sql
from hazardgrid.plans.catalog import QUERIES
from tests.support import assert_matches_sql

QUERIES_REQUIRING_DELIVERY = ["publish_results", "read_party_records"]
QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"


def documented_columns(name):
    entry = re.search(
        rf"^\*\*`{name}`\*\*.*?Columns:(.*?)\.$",
        QUERY_DOCS_PATH.read_text(),
        re.M | re.S,
    )
    assert entry, f"{name} is missing from {QUERY_DOCS_PATH}"
    return re.findall(r"\w+", entry[1])


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def check_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        assert result_df.columns == documented_columns(name)
        if sql.has_statement(name):
            assert_matches_sql(result_df, name, data_dir)
        else:
            result_df.toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(check_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if sql.has_statement(name)])
def test_query_matches_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(outcomes, name, tables):
    if name in QUERIES_REQUIRING_DELIVERY:
        with pytest.raises(FileNotFoundError):
            outcomes[name, tables].result()
    else:
        outcomes[name, tables].result()
