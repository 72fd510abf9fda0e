"""Event export: sampling, flattening, serialization and upload."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from growthlens.jobs import export as export_jobs
from growthlens.operators import batching, export
from growthlens.plans.sql_fragments import PARSED_EVENTS, TIMED_EXPORT_ROWS
from growthlens.runtime import scratch_folder
from growthlens.sources.publishing import materialize
from growthlens.sources.receivers import folder_receiver, read_envelopes
from growthlens.sources.warehouse import Warehouse

# Dummy project token for envelopes that never leave the cluster. It is not a real credential.
PLACEHOLDER_TOKEN = "test-token"


def trim_events(spark: SparkSession, source: str) -> DataFrame:
    """Filter to four event types and a deterministic 25% sample of users to fit a service quota."""
    return export.trim_events(Warehouse(spark, source).events, user_fraction=0.25)


def export_quota_plan(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly tracked users and the fraction that fits a quota of 10,000."""
    return export.export_quota_plan(Warehouse(spark, source).events)


def flatten_events(spark: SparkSession, source: str) -> DataFrame:
    """Flatten four event types into wide rows, with user attributes and event properties as columns."""
    warehouse = Warehouse(spark, source)
    return export.flatten_events(warehouse.events, warehouse.users)


FLATTEN_EVENTS_SQL = f"""
SELECT nullif(COLUMNS(*), '') FROM (
    SELECT DISTINCT event_id AS insert_id, user_id, event_name AS event_type,
           strftime(event_timestamp, '%Y-%m-%d %H:%M:%S') AS time, e.product, ab_variant, segment, country, plan_type,
           bag ->> 'step_name' AS step_name, bag ->> 'feature_name' AS feature_name, bag ->> 'platform' AS platform,
           bag ->> 'signup_source' AS signup_source, bag ->> 'days_since_signup' AS days_since_signup,
           bag ->> 'note' AS note
    FROM {PARSED_EVENTS} e LEFT JOIN app_users USING (user_id)
    WHERE user_id IS NOT NULL
      AND event_name IN ('account_created', 'onboarding_step_completed', 'session_started', 'feature_used')
)
"""


def prepare_export_file(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the flattened events as the input CSV file for the upload."""
    warehouse = Warehouse(spark, source)
    return export_jobs.prepare_export_file(
        warehouse.events,
        warehouse.users,
        target or scratch_folder(spark, "export_file"),
    )


PREPARE_EXPORT_FILE_SQL = FLATTEN_EVENTS_SQL


def event_envelopes(
    spark: SparkSession, source: str, *, token: str = PLACEHOLDER_TOKEN
) -> DataFrame:
    """Serialize each flattened event as a JSON envelope for import into an analytics service."""
    return export.event_envelopes(
        Warehouse(spark, source).table("export_rows"), constants={"token": token}
    )


_PROPERTY_COLUMNS = (
    "COLUMNS(* EXCLUDE (insert_id, user_id, event_type, time, epoch_seconds))"
)

EVENT_ENVELOPES_SQL = rf"""
WITH cleaned AS (
    SELECT insert_id, user_id, event_type, epoch_seconds,
           CASE WHEN NOT regexp_full_match({_PROPERTY_COLUMNS}, '[\s\pZ]*(nan)?[\s\pZ]*') THEN {_PROPERTY_COLUMNS} END
    FROM {TIMED_EXPORT_ROWS}
), bags AS (
    SELECT *, json_merge_patch('{{}}', to_json(struct_pack(
               ab_variant, country, days_since_signup, feature_name, note, plan_type, product, segment, step_name
           ))) AS kept,
           json_object('distinct_id', user_id, 'time', epoch_seconds, '$insert_id', insert_id, 'token', 'test-token')
               AS standard
    FROM cleaned
)
SELECT insert_id, user_id AS distinct_id, event_type AS event, epoch_seconds,
       coalesce(array_to_string(json_keys(kept), ','), '') AS property_names,
       json_object('event', event_type, 'properties', json_merge_patch(standard, kept))::VARCHAR AS envelope
FROM bags
"""


def batch_events(
    spark: SparkSession, source: str, *, token: str = PLACEHOLDER_TOKEN
) -> DataFrame:
    """Batch event envelopes into numbered JSON arrays of up to 2,000 events."""
    return batching.batch_events(event_envelopes(spark, source, token=token))


def deliver_batches(spark: SparkSession, source: str) -> DataFrame:
    """Send every batch to a drop folder without retries, and return each batch's delivery status."""
    target = scratch_folder(spark, "delivery")
    receiver = folder_receiver(spark, f"{target}/received")
    outcomes = batching.deliver_batches(
        batch_events(spark, source), receiver, requests_per_second=math.inf
    )
    return materialize(outcomes, f"{target}/outcomes")


DELIVER_BATCHES_SQL = """
SELECT (n - 1) // 2000 + 1 AS batch_no, count(*) AS event_count, 'sent' AS status, NULL::VARCHAR AS message
FROM (SELECT row_number() OVER () AS n FROM export_rows) GROUP BY 1
"""


def write_event_batches(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    token: str = PLACEHOLDER_TOKEN,
) -> DataFrame:
    """Publish envelopes as ready-to-send JSON arrays of up to 2,000 events, partitioned by month."""
    wide_events = Warehouse(spark, source).table("export_rows")
    target = target or scratch_folder(spark, "batches")
    return export_jobs.write_event_batches(wide_events, target, token=token)


WRITE_EVENT_BATCHES_SQL = f"""
WITH numbered AS (
    SELECT strftime(make_timestamp(epoch_seconds * 1000000), '%Y-%m') AS shard, epoch_seconds,
           row_number() OVER (PARTITION BY shard ORDER BY epoch_seconds) AS n
    FROM {TIMED_EXPORT_ROWS}
)
SELECT shard, (n - 1) // 2000 + 1 AS batch_no, count(*) AS event_count, min(epoch_seconds) AS first_epoch,
       max(epoch_seconds) AS last_epoch
FROM numbered GROUP BY 1, 2
"""


def export_resume(spark: SparkSession, source: str) -> DataFrame:
    """Run a resumable upload to a drop folder in three passes (half, remainder, no-op) and count received events."""
    target = scratch_folder(spark, "upload")
    state_path = f"{target}/state"
    received_path = f"{target}/received"
    receiver = folder_receiver(spark, received_path, keep_repeats=True)

    upload = export_jobs.ResumableUpload(spark, state_path)
    upload.prepare(
        Warehouse(spark, source).table("export_rows"), token=PLACEHOLDER_TOKEN
    )
    for up_to_batch in (upload.batches().count() // 2, None, None):
        export_jobs.ResumableUpload(spark, state_path).send(
            receiver, requests_per_second=math.inf, up_to_batch=up_to_batch
        )
    return (
        read_envelopes(spark, received_path)
        .groupBy("event_type")
        .agg(
            count("*").alias("received"),
            count_distinct("insert_id").alias("distinct_events"),
            count_distinct("distinct_id").alias("distinct_users"),
        )
    )


EXPORT_RESUME_SQL = """
SELECT event_type, count(*) AS received, count(DISTINCT insert_id) AS distinct_events,
       count(DISTINCT user_id) AS distinct_users
FROM export_rows GROUP BY 1
"""
