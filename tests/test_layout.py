"""Tests that the warehouse storage layout avoids shuffles and JSON parsing without changing report results."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from growthlens.functions.properties import (
    PARSED_PROPERTIES,
    event_property,
    parsed_properties,
    property_value,
)
from growthlens.jobs.quality import validate_tracking_plan
from growthlens.jobs.refresh import load_snapshot
from growthlens.operators.profiling import property_catalog
from growthlens.plans.catalog import QUERIES, get_reference_sql
from growthlens.sources.event_store import EventStore
from growthlens.sources.publishing import resolve_published_path
from growthlens.sources.warehouse import CORE_TABLES, Warehouse, load_table
from tests.awkward_tables import PROPERTY_PAYLOADS
from tests.builders import event, step, user, values, write_tables
from tests.comparison import assert_matches_sql
from tests.measures import physical_plan

LAYOUT_AWARE_QUERIES = [
    "segment_profile",
    "n_day_retention",
    "ab_secondary_metrics",
    "user_summary",
    "onboarding_funnel",
    "feature_breakdown",
    "flatten_events",
    "audit_table_integrity",
]


def load(spark, source: str, target: Path, bucket_rows: int | None = None) -> str:
    tables = {name: load_table(spark, name, source) for name in CORE_TABLES}
    load_snapshot(spark, tables, str(target), bucket_rows=bucket_rows)
    return str(target)


@pytest.fixture(scope="module")
def even(spark, awkward_source, tmp_path_factory) -> str:
    """Load the edge-case tables with buckets large enough for any single user's rows."""
    return load(
        spark,
        awkward_source,
        tmp_path_factory.mktemp("even") / "a warehouse",
        bucket_rows=400,
    )


@pytest.fixture(scope="module")
def crowded(spark, awkward_source, tmp_path_factory) -> str:
    """Load the edge-case tables with buckets too small for the skewed user, who has a third of the sessions."""
    return load(
        spark, awkward_source, tmp_path_factory.mktemp("crowded"), bucket_rows=180
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("warehouse", ["even", "crowded"])
def test_warehouse_reports_match_reference_sql_on_source(
    spark, awkward_source, request, warehouse
):
    warehouse_path = request.getfixturevalue(warehouse)

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, warehouse_path),
            get_reference_sql(name),
            awkward_source,
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check_query, LAYOUT_AWARE_QUERIES))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name", ["segment_profile", "n_day_retention", "churn_status", "feature_retention"]
)
def test_bucketed_users_and_sessions_join_without_shuffle_on_user_id(
    spark, awkward_source, even, name
):
    shuffle_pattern = r"hashpartitioning\([^)]*user_id"
    assert re.search(
        shuffle_pattern, physical_plan(QUERIES[name](spark, awkward_source))
    )
    assert not re.search(shuffle_pattern, physical_plan(QUERIES[name](spark, even)))


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_user_spans_multiple_partitions_and_other_users_stay_bucketed(
    spark, crowded
):
    user_partitions = (
        Warehouse(spark, crowded)
        .sessions.select("user_id", spark_partition_id())
        .distinct()
    )
    partition_counts = dict(user_partitions.groupBy("user_id").count().collect())
    assert partition_counts.pop("u0") > 1 and set(partition_counts.values()) == {1}
    assert (
        physical_plan(QUERIES["segment_profile"](spark, crowded)).count(
            "Bucketed: true"
        )
        == 2
    )


def test_validation_and_catalog_of_loaded_events_match_reference_sql(
    spark, awkward_source, even, tmp_path
):
    events = Warehouse(spark, even).events
    plan = load_table(spark, "tracking_plan", awkward_source)
    findings = validate_tracking_plan(events, plan, str(tmp_path))
    assert_matches_sql(
        findings, get_reference_sql("validate_tracking_plan"), awkward_source
    )
    assert_matches_sql(
        property_catalog(events, plan),
        get_reference_sql("property_catalog"),
        awkward_source,
    )


def test_load_table_filters_users_by_id(spark, crowded):
    assert values(
        load_table(spark, "app_users", crowded, ids=["Ü 1", "nobody"]), "user_id"
    ) == ["Ü 1"]


@pytest.mark.parametrize(
    "name",
    ["onboarding_funnel", "time_to_activate", "feature_breakdown", "flatten_events"],
)
def test_reports_on_loaded_events_skip_json_parsing_and_prune_unused_keys(
    spark, even, name
):
    plan = physical_plan(QUERIES[name](spark, even))
    assert "from_json" not in plan and not re.search(r"\bproperties:string", plan)
    assert f"{PARSED_PROPERTIES}:struct<0:string" in plan


def test_preparsed_properties_match_parsing_on_read(frames):
    payloads = [
        *PROPERTY_PAYLOADS,
        "{'step_name': 'first', 'n': 1, 'step_name': 'last'}",
        "{'n': 1.50, 'a.b': [1], 'say \"x\"': 2}",
    ]
    events = frames.events(
        *[event("a", "x", properties=payload) for payload in payloads]
    )
    events = events.withColumn(PARSED_PROPERTIES, parsed_properties())
    keys = ["step_name", "step_number", "inner", "note", "n", "a.b", 'say "x"']
    preparsed = events.select(*[event_property(events, key) for key in keys]).collect()
    assert (
        preparsed == events.select(*map(property_value, keys)).collect()
        and preparsed[-2][0] == "last"
    )


def test_common_keys_are_shredded_and_appended_events_are_parsed(
    spark, frames, tmp_path
):
    tables = {
        "app_users": [user("a"), user("b")],
        "app_events": [step("a", "first_message") for _ in range(20)],
    }
    warehouse = load(spark, write_tables(tmp_path, tables), tmp_path / "warehouse")
    (file,) = Path(resolve_published_path(spark, warehouse)).glob(
        "app_events.parquet/*/*.parquet"
    )
    columns = [column.path for column in pq.read_metadata(file).schema]
    assert f"{PARSED_PROPERTIES}.typed_value.step_name.typed_value" in columns
    EventStore(spark, warehouse).add(
        frames.events(step("b", "first_message")), label="later"
    )
    assert values(
        QUERIES["onboarding_funnel"](spark, warehouse), "step_3_first_message"
    ) == [2]
