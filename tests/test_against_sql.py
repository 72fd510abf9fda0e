"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from growthlens.plans.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Queries that return a fixed set of rows regardless of input, or whose persisted state starts empty.
SENSITIVE_TO_EMPTY_INPUT = [
    "ab_z_test",
    "ab_p_value",
    "ab_power",
    "weekly_retention_curve",
    "executive_dashboard_refresh",
    "audit_table_integrity",
    "load_warehouse",
    "delivery_to_reports",
    "publish_csv_extract",
    "upsert_users",
    "refresh_warehouse",
    "merge_late_sessions",
    "incremental_event_load",
    "export_resume",
    "write_event_batches",
    "stream_event_ingest",
    "stream_session_pairs",
]

CASES = [
    *[(name, "small_source") for name in QUERIES_WITH_SQL],
    *[(name, "awkward_source") for name in QUERIES_WITH_SQL],
    *[(name, "empty_source") for name in SENSITIVE_TO_EMPTY_INPUT],
]


def compare(spark: SparkSession, name: str, source: str, may_broadcast: bool) -> None:
    session = spark.newSession()
    if not may_broadcast:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(QUERIES[name](session, source), get_reference_sql(name), source)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single small query leaves most cores idle.

    Auto-broadcast is disabled for the edge-case tables so they use shuffle joins, as large tables would.
    """
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, source_fixture): pool.submit(
            compare,
            spark,
            name,
            request.getfixturevalue(source_fixture),
            source_fixture != "awkward_source",
        )
        for name, source_fixture in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
