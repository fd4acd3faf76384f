"""Every ready-made query against its SQL, on the shared tables, on odd rows and on no records at all."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyframe.queries import all_queries, get_reference_sql
from tests.support import assert_matches_sql, settings, get_tables_dir

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
NO_BROADCAST_CONF = {
    "spark.tallyframe.broadcastLimitBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.crossJoin.enabled": "false",
}


@pytest.fixture(
    scope="module",
    params=["shared tables", "odd rows without broadcasts", "no records"],
)
def comparisons(request, spark, odd_dir, recordless_dir):
    """Yield a comparison future for each query. Small queries are latency-bound, so several run concurrently."""
    data_dir, conf_overrides = {
        "shared tables": (get_tables_dir("sf0.01"), {}),
        "odd rows without broadcasts": (odd_dir, NO_BROADCAST_CONF),
        "no records": (recordless_dir, {}),
    }[request.param]

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, get_reference_sql(QUERIES[name])
        )

    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in QUERIES_WITH_SQL}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_handles_empty_input(spark, recordless_dir, name):
    rows = QUERIES[name](spark, recordless_dir).collect()
    if name == "approx_result_sizes":
        assert [row.est_groups for row in rows] == [0] * 43
    else:
        assert rows == []
