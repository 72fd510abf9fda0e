"""Partition sizing for the property catalog."""

import re

import pytest

from growthlens.operators.profiling import property_catalog
from tests.builders import event, values
from tests.measures import physical_plan


@pytest.mark.parametrize("n_events", [100, 200])
def test_partitions_scale_with_event_count_without_shuffling_exploded_keys(
    frames, monkeypatch, n_events
):
    monkeypatch.setattr("growthlens.operators.skew.ROWS_PER_TASK", 20)
    rows = [event("a", "x", properties="{'a': 1, 'b': ''}") for _ in range(n_events)]
    catalog = property_catalog(
        frames.events(*rows, *rows), frames.table("tracking_plan")
    )
    assert re.findall(
        r"hashpartitioning\(event_id#\d+, ([^)]*)\)", physical_plan(catalog)
    ) == [str(n_events // 10)]
    counts = values(catalog.orderBy("property_key"), "event_count", "empty_values")
    assert counts == [(n_events, 0), (n_events, n_events)]
