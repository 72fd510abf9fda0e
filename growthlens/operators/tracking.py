"""Validation of event properties against the tracking plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    format_string,
    inline_outer,
    lit,
    map_keys,
    rlike,
    schema_of_variant,
    struct,
    transform,
    transform_values,
    when,
)

from growthlens.functions.properties import (
    PARSED_PROPERTIES,
    let,
    property_texts,
    typed_properties,
)
from growthlens.operators.skew import join_dimension

# Fast-path patterns for non-empty values: a string without quotes or escapes, and a 64-bit integer.
_PLAIN_CHARACTERS = r"""[^'"\\\x00-\x1f]++"""
_PLAIN_VALUES = {
    "text": f"'{_PLAIN_CHARACTERS}'|\"{_PLAIN_CHARACTERS}\"",
    "integer": "0|-?[1-9][0-9]{0,17}",
}
_NEVER = "(?!)"


def tracking_findings(events: DataFrame, tracking_plan: DataFrame) -> DataFrame:
    """Return deduplicated events with `findings`, an array of tracking plan violations (empty for valid events).

    Each element has a `finding` and, where applicable, a `property_key`. An `unplanned_event` or a
    `malformed` payload is reported as the event's only finding. Otherwise each key may be flagged
    as `missing`, `wrong_type` or `unplanned_key`.

    Nearly all events are valid and parsing is expensive, so a regex fast path first accepts valid
    payloads with simple formatting. Only the rest are parsed and validated key by key.
    """
    rules = tracking_plan.groupBy("event_name").agg(
        collect_set(struct("property_key", "value_type", "is_required")).alias("rules"),
        _clean_pattern().alias("clean_pattern"),
    )
    findings = (
        when(col("rules").isNull(), array(_finding_struct("unplanned_event")))
        .when(rlike("properties", "clean_pattern"), array())
        .otherwise(
            let(
                transform_values(typed_properties(), _json_value_type),
                _check_properties,
            )
        )
    )
    # Parsed properties are all strings, so validate types against the raw payload.
    events = events.drop(PARSED_PROPERTIES)
    with_rules = join_dimension(
        events.distinct(),
        rules,
        ["event_name"],
        spread_by="event_id",
        hot_keys_from=events,
    )
    # Sort by event name because Spark recompiles the regex whenever it differs from the previous row's.
    return with_rules.sortWithinPartitions("event_name").select(
        *events.columns, findings.alias("findings")
    )


def summarize_findings(checked_events: DataFrame) -> DataFrame:
    """Count `tracking_findings` events by name and finding, including `ok`, with the lowest event id as an example."""
    return (
        checked_events.select("event_name", "event_id", inline_outer("findings"))
        .groupBy(
            "event_name",
            coalesce("finding", lit("ok")).alias("finding"),
            "property_key",
        )
        .agg(count("*").alias("event_count"), F.min("event_id").alias("first_event_id"))
    )


def _finding_struct(name: str, key: Column | None = None) -> Column:
    return struct(
        lit(name).alias("finding"), lit(key).cast("string").alias("property_key")
    )


def _check_properties(kinds: Column) -> Column:
    """Return a payload's violations of its event's `rules`. `kinds` maps each key to its `_json_value_type`."""

    def check_rule(rule: Column) -> Column:
        key = rule["property_key"]
        is_missing = kinds[key].isNull() & rule["is_required"]
        is_wrong_type = kinds[key] != rule["value_type"]
        return when(is_missing, _finding_struct("missing", key)).when(
            is_wrong_type, _finding_struct("wrong_type", key)
        )

    unplanned_keys = array_except(map_keys(kinds), "rules.property_key")
    key_findings = concat(
        array_compact(transform("rules", check_rule)),
        transform(unplanned_keys, lambda key: _finding_struct("unplanned_key", key)),
    )
    return when(kinds.isNull(), array(_finding_struct("malformed"))).otherwise(
        key_findings
    )


def _json_value_type(key: Column, value: Column) -> Column:
    """Classify a JSON value as `text`, `integer` or `other`. Return null for JSON null and empty strings."""

    def classify(json_type: Column) -> Column:
        overflows_bigint = json_type.rlike(r"\ADECIMAL\((?:19|[23][0-9]),0\)")
        overflows_decimal = (json_type == "DOUBLE") & property_texts()[key].rlike(
            r"\A-?[0-9]+\z"
        )
        return (
            when(json_type == "STRING", when(value.cast("string") != "", "text"))
            .when(
                (json_type == "BIGINT") | overflows_bigint | overflows_decimal,
                "integer",
            )
            .when(json_type != "VOID", "other")
        )

    return let(schema_of_variant(value), classify)


def _clean_pattern() -> Column:
    """Aggregate an event's rules into a regex that matches only valid payloads.

    A matching payload has every required key, and only planned keys with simple values of the
    expected types. Anything else, valid or not, falls back to the parser.
    """
    key_name = when(
        col("property_key").rlike(r"\A\w+\z"), col("property_key")
    ).otherwise(_NEVER)
    key = format_string("""(?:'%1$s'|"%1$s"):""", key_name)
    value_patterns = [
        when(col("value_type") == type_name, pattern)
        for type_name, pattern in _PLAIN_VALUES.items()
    ]
    empty_alternative = when(col("is_required"), "").otherwise("|''|\"\"")
    member_pattern = format_string(
        "%s ?(?:%s%s)", key, coalesce(*value_patterns, lit(_NEVER)), empty_alternative
    )
    lookaheads = array_join(
        collect_set(when(col("is_required"), format_string("(?=.*?%s)", key))), ""
    )
    member_alternatives = array_join(collect_set(member_pattern), "|")
    return format_string(
        r"\A%s\{(?:(?:%s)(?:, ?+(?!\})|(?=\})))*+\}\z", lookaheads, member_alternatives
    )
