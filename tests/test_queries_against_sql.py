"""Check that every query expressible in SQL exactly matches its reference SQL statement."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans import get_query_catalogue
from tallyhouse.plans.sql import list_statement_names, statement
from tests.support import assert_same_table, run_sql

QUERIES = get_query_catalogue()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(list_statement_names()))
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_SQL))

# Physical plans must not contain Cartesian products, nested loop joins or Python UDFs.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, data_dir):
        df = QUERIES[name](spark, data_dir)
        assert not UNSCALABLE_OPERATORS.findall(
            df._jdf.queryExecution().executedPlan().toString()
        )
        return df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_sql(request.getfixturevalue(data), statement(name))
    assert_same_table(results[name, data].result(), expected)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_case_and_empty_tables(results, name, data):
    arrow_table = results[name, data].result()
    assert arrow_table.num_rows > 0 or data == "empty_dir"
