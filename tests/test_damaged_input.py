"""Fuzz tests comparing the parsers with plain Python references on thousands of mutated synthetic lines."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime
from random import Random

from pyspark.sql.types import StructType

from tests.support import assert_same_rows
from wayline.execution import create_local_df
from wayline.sources.csv_lines import parse_csv
from wayline.sources.json_lines import discover_json_schema, parse_json
from wayline.sources.messages import decode_messages

JSON_LINES = [
    '{"n": 12, "x": -1.5e2, "text": "a b"}',
    '{"text":"\\"\\\\\\u00e4","x":3,"more":{"n":[1,"z"]},"n":null}',
    '{"n":"one","x":true,"n":1,"x":0.25,"text":" "}',
]
JSON_MUTATION_TOKENS = [
    *"\"\\{}[],: \t0-+.e'ä/\0",
    "null",
    "NaN",
    '"n":7,',
    '"x":"7",',
    "\\u0022",
    "99999999999",
    "e999",
]
CSV_LINES = [
    "2025-03-09 02:30:00,-40.75,12,base",
    '"2024-02-29 23:59:59","1e3","-0","a,b"',
    ",,,",
]
CSV_MUTATION_TOKENS = [*'",, \t0139-+.eET:Zdä\r\\٣', '""', "nan", "99999999999", "e999"]


def mutate_lines(lines: list[str], tokens: list[str], count: int = 20_000) -> list[str]:
    """Return the distinct input lines plus variants with up to three random deletions, replacements or insertions."""
    rng, corpus = Random(1), set(lines)
    for _ in range(count):
        line = rng.choice(lines)
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(line))
            line = (
                line[:start]
                + rng.choice(["", *tokens])
                + line[start + rng.choice([0, 0, 1, 1, 4]) :]
            )
        corpus.add(line)
    return sorted(corpus)


def try_parse(parser, line: str):
    try:
        return parser(line)
    except ValueError:
        return None


def require(condition: object) -> None:
    if not condition:
        raise ValueError


def as_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    require(str(timestamp.replace(microsecond=0, tzinfo=None)) == text)
    return timestamp


def as_number(text: str) -> float:
    require(
        re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", text, re.ASCII)
        and math.isfinite(float(text))
    )
    return float(text)


def as_int(text: str) -> int:
    require(re.fullmatch(r"-?\d+", text, re.ASCII) and -(2**31) <= int(text) < 2**31)
    return int(text)


def read_csv(line: str) -> tuple:
    match = re.fullmatch(",".join(['("[^"]*"|[^",]*)'] * 4), line)
    require(match)
    fields = [field.strip('"') for field in match.groups()]
    return tuple(
        parser(text) if text else None
        for parser, text in zip([as_time, as_number, as_int, str], fields)
    )


def read_message(payload: str) -> tuple:
    dt, lat, lon, base, rdt, *_ = payload.split(",")
    require(rdt)
    return as_time(dt), as_number(lat), as_number(lon), base, rdt


def read_object(line: str) -> dict:
    fields = json.loads(line, parse_constant=lambda _: require(False))
    require(isinstance(fields, dict))
    return fields


def read_json(line: str) -> tuple:
    n, x, text = map(read_object(line).get, ["n", "x", "text"])
    return (
        None if n is None else as_int(repr(n)),
        None if x is None else as_number(repr(x)),
        text,
    )


def assert_matches_reference_parser(actual: dict, parser) -> None:
    expected = {line: try_parse(parser, line) for line in actual}
    assert (
        0.03
        < sum(values is not None for values in expected.values()) / len(expected)
        < 0.97
    )
    assert {
        line: (actual[line], expected[line])
        for line in actual
        if actual[line] != expected[line]
    } == {}


def test_parse_csv_matches_reference_on_fuzzed_lines(spark):
    lines_df = create_local_df(
        spark, zip(mutate_lines(CSV_LINES, CSV_MUTATION_TOKENS)), "line string"
    )
    parsed_df = parse_csv(
        lines_df, StructType.fromDDL("dt timestamp_ntz, x double, n int, text string")
    )
    assert_matches_reference_parser(
        {row.line: row[2:] if row.is_record else None for row in parsed_df.collect()},
        read_csv,
    )


def test_decode_messages_matches_reference_on_fuzzed_payloads(spark):
    payloads = mutate_lines(
        ["2025-03-09 02:30:00,40.75,-7e1,base,99"], CSV_MUTATION_TOKENS
    )
    decoded_df = decode_messages(
        create_local_df(spark, zip(map(str.encode, payloads)), "payload binary")
    )
    assert_matches_reference_parser(
        {
            row.payload.decode(): None if row.reason else row[2:]
            for row in decoded_df.collect()
        },
        read_message,
    )


def test_parse_json_matches_reference_on_fuzzed_lines(spark):
    lines_df = create_local_df(
        spark, zip(mutate_lines(JSON_LINES, JSON_MUTATION_TOKENS)), "line string"
    )
    actual = {}
    for line, is_record, n, x, text in parse_json(
        lines_df, StructType.fromDDL("n int, x double, text string")
    ).collect():
        is_json_text = not isinstance(
            (try_parse(read_object, line) or {}).get("text"), str | None
        )
        actual[line] = (
            (n, x, json.loads(text) if is_json_text else text) if is_record else None
        )
    assert_matches_reference_parser(actual, read_json)


def test_json_schema_inference_matches_reference_on_fuzzed_lines(spark):
    lines = mutate_lines(JSON_LINES, JSON_MUTATION_TOKENS)
    types_by_field = defaultdict(list)
    spark_types = {
        int: "bigint",
        float: "double",
        bool: "boolean",
        list: "array",
        dict: "struct",
        str: "string",
    }
    for line in lines:
        for name, value in (try_parse(read_object, line) or {}).items():
            overflows_bigint = isinstance(value, int) and not -(2**63) <= value < 2**63
            types_by_field[name] += (
                []
                if value is None
                else ["double" if overflows_bigint else spark_types[type(value)]]
            )

    def find_common_type(types: set[str]) -> str:
        return (
            min(types)
            if len(types) == 1
            else "double" if types == {"bigint", "double"} else "string"
        )

    expected = [
        (name, find_common_type(set(types)), len(types))
        for name, types in types_by_field.items()
    ]
    assert_same_rows(
        discover_json_schema(create_local_df(spark, zip(lines), "line string")),
        expected,
    )
