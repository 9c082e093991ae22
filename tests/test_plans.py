"""Check that every query with a reference SQL statement exactly matches its DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flightlens.plans.catalog import discover_plans
from flightlens.session import overridden
from tests.odd_tables import write_edge_case_tables
from tests.support import LOW_LIMITS_CONF, assert_matches_sql, data_dir

PLANS = discover_plans()
PLAN_NAMES_WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Yield a future for each selected comparison.

    Comparisons run concurrently because no single one saturates the cores. The edge-case
    tables are queried with every hot key split and in a time zone far from UTC.
    """
    datasets = {
        "stored": (data_dir("sf0.01"), {}),
        "odd": (
            odd_dir,
            {**LOW_LIMITS_CONF, "spark.sql.session.timeZone": "America/St_Johns"},
        ),
    }

    def compare(name, dataset):
        session, (input_dir, conf) = spark.newSession(), datasets[dataset]
        with overridden(session, conf):
            assert_matches_sql(
                PLANS[name].run(session, input_dir), PLANS[name].sql, input_dir
            )

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(compare, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["stored", "odd"])
@pytest.mark.parametrize("name", PLAN_NAMES_WITH_SQL)
def test_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", [name for name in PLANS if name not in PLAN_NAMES_WITH_SQL]
)
def test_queries_without_sql_accept_empty_tables(spark, tmp_path, name):
    write_edge_case_tables(tmp_path, empty=True)
    assert PLANS[name].run(spark, str(tmp_path)).collect() == []
