"""Tests for per-task data volume when `insert_if_absent` deduplicates incoming rows against existing keys."""

import re
from unittest.mock import patch

import pytest

from growthlens.sources.table import Table, insert_if_absent
from tests.builders import values
from tests.measures import physical_plan


@pytest.mark.usefixtures("no_broadcast")
def test_shuffles_before_sorting_and_scales_partitions_with_incoming_and_existing_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("growthlens.operators.skew.ROWS_PER_TASK", 20)
    table = Table(spark, str(tmp_path))
    df = spark.range(400).selectExpr("id % 200 AS key", "string(id % 2) AS text")
    insert_if_absent(table, df.filter("key < 100"), ["key"], label="first")
    with patch.object(table, "append", wraps=table.append) as append_spy:
        insert_if_absent(table, df, ["key"], label="second")
    plan = physical_plan(append_spy.call_args.args[0])
    assert (
        re.findall(r"(?m)^\(\d+\) (Exchange|Sort|\w+Aggregate)\b", plan)[0]
        == "Exchange"
    )
    assert re.findall(r"hashpartitioning\(key#\w+, (\d+)\)", plan) == ["25", "25"]
    assert sorted(values(table.read(), "key")) == list(range(200))
