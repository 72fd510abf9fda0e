"""Query scalability: pruning, no row explosion, and balanced partitions when a hot key has a third of the rows."""

import re
import statistics
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from growthlens.jobs.analyses import ANALYSES
from growthlens.operators.batching import number_rows
from growthlens.operators.medians import exact_medians
from growthlens.operators.preparation import session_events
from growthlens.operators.reshape import create_local_dataframe
from growthlens.operators.revenue import usage_by_plan_held
from growthlens.operators.skew import join_dimension
from growthlens.plans.catalog import QUERIES
from growthlens.runtime import session_override
from growthlens.sources.publishing import write_parquet
from tests.builders import day, session, subscription, user, values
from tests.comparison import assert_same_rows

REPORT_TOPICS = (
    "funnels",
    "retention",
    "engagement",
    "experiments",
    "features",
    "revenue",
)
REPORTS = sorted(
    {
        *ANALYSES,
        *(
            name
            for name, query in QUERIES.items()
            if query.__module__.endswith(REPORT_TOPICS)
        ),
    }
)


def physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE partition coalescing so small shuffles use multiple tasks, as large ones would."""
    with session_override(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_row_explosion_and_forced_broadcasts(
    spark, small_source, capsys, name
):
    plan = physical_plan(QUERIES[name](spark, small_source), capsys)
    assert not re.findall(r"Python|Arrow|Cartesian|Broadcast|Expand", plan)


def test_funnel_pushes_down_event_filter_and_prunes_columns(
    spark, small_source, capsys
):
    plan = physical_plan(QUERIES["onboarding_funnel"](spark, small_source), capsys)
    assert "EqualTo(event_name,onboarding_step_completed)" in plan
    assert plan.count("from_json") == 1
    assert not re.findall(r"event_id|session_id|received_at|country", plan)


@pytest.mark.usefixtures("no_broadcast", "fixed_partitions")
@pytest.mark.parametrize("hot_key", [0, None])
def test_dimension_join_balances_hot_key_and_matches_left_join(spark, hot_key):
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 5_000)
    facts = spark.range(30_000).withColumn("key", join_key)
    dimension = spark.range(4_000).select(
        col("id").alias("key"), (-col("id")).alias("attribute")
    )
    joined = join_dimension(facts, dimension, ["key"], spread_by="id")
    assert_same_rows(joined.collect(), facts.join(dimension, "key", "left").collect())
    assert (
        max(values(joined.groupBy(spark_partition_id()).count(), "count"))
        < 30_000 / 8 * 1.2
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_row_numbering_splits_duplicates_across_partitions_without_gaps(spark):
    is_dup = col("id") % 2 == 0
    df = spark.range(0, 16_000, 1, 16).select(
        when(~is_dup, col("id") % 3).alias("shard"),
        when(is_dup, 0).otherwise(F.hash("id") % 50).alias("time"),
    )
    numbered = number_rows(df, within=["shard"], order_by=["time"])
    shards = defaultdict(list)
    for shard, position, time in values(numbered, "shard", "position", "time"):
        shards[shard].append((position, time))
    assert len(shards[None]) == 8_000
    for shard_rows in shards.values():
        assert sorted(shard_rows) == list(
            enumerate(sorted(time for _, time in shard_rows))
        )
    assert (
        max(spark.read.parquet(path).count() for path in numbered.inputFiles())
        < 16_000 / 8 * 1.6
    )


def test_writes_skewed_partition_to_multiple_files_and_small_partition_to_one(
    spark, tmp_path
):
    df = spark.range(0, 200_000, 1, 16).select(
        xxhash64("id").alias("value"), (col("id") < 100).alias("quiet")
    )
    with session_override(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "400KB"
    ):
        write_parquet(df, str(tmp_path / "out"), "quiet")
    assert len(list(tmp_path.glob("out/quiet=false/*.parquet"))) >= 4
    assert len(list(tmp_path.glob("out/quiet=true/*.parquet"))) == 1


def test_bucketed_medians_match_sort_based_medians(spark):
    rng = Random(0)
    samplers = [
        lambda: rng.gauss(0, 1),
        lambda: float(rng.randrange(3)),
        lambda: 5 + rng.random() / 1e9,
        lambda: rng.choice([-1e18, 0.0, 1e-30, 1e18, None]),
    ]
    groups = {
        i or None: [samplers[i % 4]() for _ in range(1 + i // 4)] for i in range(160)
    }
    pairs = [(key, value) for key, group in groups.items() for value in group]
    df = create_local_dataframe(spark, pairs, "key int, value double")
    non_null = {
        key: [value for value in group if value is not None]
        for key, group in groups.items()
    }
    expected = {
        key: (len(group), statistics.median(group))
        for key, group in non_null.items()
        if group
    }
    assert {
        row.key: row[1:] for row in exact_medians(df, ["key"], "value").collect()
    } == expected


def test_long_session_expansion_is_distributed_across_tasks(frames):
    events = session_events(
        frames.sessions(session("a", message_count=2_000_000)), frames.users(user("a"))
    )
    rows_per_task = values(events.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == 2_000_002 and max(rows_per_task) < 2_000_000 / 4


def test_usage_by_plan_handles_user_with_thousands_of_overlapping_subscriptions(frames):
    rng = Random(0)
    periods = [
        (start, start + rng.randint(-1, 9))
        for start in rng.choices(range(0, 400, 7), k=3_000)
    ]
    periods += [
        (start, start + rng.randint(1, 60)) for start in rng.sample(range(400), 12)
    ]
    rows = [
        subscription("a", start, churn_date=day(end), to_plan=str(n))
        for n, (start, end) in enumerate(periods)
    ]
    by_day = [
        [(start, n) for n, (start, end) in enumerate(periods) if start <= offset < end]
        for offset in range(420)
    ]
    sessions = frames.sessions(*[session("a", offset) for offset in range(420)])
    usage = usage_by_plan_held(
        frames.users(user("a")), sessions, frames.subscriptions(*rows)
    )
    expected = Counter(
        str(max(active_plans)[1]) if active_plans else "free" for active_plans in by_day
    )
    assert dict(values(usage, "plan_held", "session_count")) == expected
