"""The fast path for parsing simple property payloads into variants. Malformed payloads are synthetic test data."""

from pyspark.sql.functions import lit, to_json

from growthlens.functions import properties
from tests.awkward_tables import PROPERTY_PAYLOADS
from tests.builders import event, values


def parse_properties_to_json(frames, payloads: list) -> list:
    events = frames.events(
        *[event("a", "x", properties=payload) for payload in payloads]
    )
    return values(
        events.select(to_json(properties.parsed_properties()).alias("json")), "json"
    )


def test_simple_payloads_parse_without_fallback_parser(frames, monkeypatch):
    monkeypatch.setattr(
        properties,
        "property_texts",
        lambda payload: lit(None).cast("map<string, string>"),
    )
    payloads = ["{'b': ' é ', 'a': -12}", '{"a":0,"b":""}', "{'a': [1]}"]
    assert parse_properties_to_json(frames, payloads) == [
        '{"a":"-12","b":" é "}',
        '{"a":"0","b":""}',
        None,
    ]


def test_fast_path_matches_fallback_parser(frames, monkeypatch):
    strings = [
        "",
        " ",
        "a, b",
        "a: b",
        "{a}",
        "[a]",
        'say "x"',
        r"a\n",
        "a\tb",
        "😀",
        " ",
        "null",
        "x" * 3_000,
    ]
    literals = [
        "0",
        "-0",
        "007",
        "-5",
        "1.50",
        "1e3",
        "9" * 18,
        "9" * 40,
        "true",
        "null",
        "x",
        "",
        "'a\"",
        '"it\'s"',
    ]
    members = [
        f"'k': {value}" for value in (*[f"'{text}'" for text in strings], *literals)
    ]
    members += [f"'{text}':1" for text in strings]
    templates = [
        "{%s}",
        "{%s, 'z': 1}",
        "{'k': 'first',%s}",
        "{%s,}",
        "{%s}\n",
        "{%s} x",
        "{%s",
        "{ %s }",
    ]
    payloads = [
        *PROPERTY_PAYLOADS,
        *[template % member for template in templates for member in members],
    ]
    with_fast_path = parse_properties_to_json(frames, payloads)
    monkeypatch.setattr(
        properties, "_parse_plain", lambda payload: lit(None).cast("variant")
    )
    assert with_fast_path == parse_properties_to_json(frames, payloads)
