"""Partitioning of staged events by month during a load."""

from pyspark.sql import DataFrameWriter

from growthlens.jobs.incremental import EventLoader
from tests.builders import at, event, values

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def test_monthly_partitioning_uses_concurrent_writers_to_avoid_a_sort(
    spark, frames, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer: DataFrameWriter, path: str, **options) -> None:
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_CONF)))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    loader = EventLoader(spark, str(tmp_path))
    loader.load_by_month(
        frames.events(
            *[event("a", "x", at(offset)) for offset in (0, 40, 0, 40, 0)]
        ).coalesce(1)
    )
    assert writer_limits[0] > 2 and spark.conf.get(MAX_FILE_WRITERS_CONF) == "0"
    assert values(loader.history().orderBy("delivery"), "new_events") == [3, 2]
