"""Tests for the line, file and message sources. The malformed lines and payloads are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tests.odd_tables import DST_GAP_TIME
from tests.support import assert_same_rows, get_physical_plan
from wayline.execution import create_local_df
from wayline.sources import files, schemas
from wayline.sources.csv_lines import parse_csv
from wayline.sources.feeds import Feed
from wayline.sources.files import (
    checked_lines,
    restore_files,
    scan_text,
    materialize_lines,
)
from wayline.sources.json_lines import discover_json_schema, parse_json
from wayline.sources.messages import decode_messages, register_decoder
from wayline.sources.tables import read_table

NUMBERS_FEED = Feed("numbers", schemas.FIRE_DETECTION[:1], "csv", has_header=True)


def read_lines(spark, parser, lines, schema: str) -> dict:
    """Map each line to its parsed values, or to None if it is not a valid record."""
    parsed_df = parser(
        create_local_df(spark, zip(lines), "line string"), StructType.fromDDL(schema)
    )
    return {
        line: tuple(values) if is_valid else None
        for line, is_valid, *values in parsed_df.collect()
    }


def read_folder(spark, input_dir) -> list:
    """Return lines as parsed for streaming. Assert that batch parsing matches, except that valid lines are unnumbered."""
    text_df = scan_text(spark.read, str(input_dir))
    columns = (
        "file_name",
        "line_no",
        "status",
        expr("IF(status = 'valid', area, NULL)"),
    )
    with checked_lines(text_df, str(input_dir), NUMBERS_FEED) as lines_df:
        rows = lines_df.select(*columns).collect()
    expected = [
        (name, None if status == "valid" else line_no, status, area)
        for name, line_no, status, area in rows
    ]
    assert_same_rows(
        materialize_lines(text_df, str(input_dir), NUMBERS_FEED).select(*columns),
        expected,
    )
    return rows


def test_parse_csv_fields_and_quoting(spark):
    expected = {
        "1,a": (1, "a"),
        ",": (None, None),
        '"",""': (None, None),
        '"-007","a,b"': (-7, "a,b"),
        '1,","': (1, ","),
        "1, ä ": (1, " ä "),
        "1," + "x" * 200_000: (1, "x" * 200_000),
        "2147483647,a": (2147483647, "a"),
        **dict.fromkeys(
            ["", "1", "1,a,", '1,a"b', '1,"a""b"', '1,"a', '1,"a"b', '1, "a"']
        ),
        **dict.fromkeys(["2147483648,a", "1.0,a", "1e1,a", "+1,a", " 1,a", "١,a"]),
    }
    assert read_lines(spark, parse_csv, expected, "n int, text string") == expected


def test_parse_csv_doubles(spark):
    expected = {"1": (1.0,), "-1.50": (-1.5,), "2E-2": (0.02,), "1e+3": (1000.0,)}
    expected |= dict.fromkeys(
        ["nan", "NaN", "Infinity", "1e999", "1.", ".5", "1d", "0x10", "1 ", "1\r", "-"]
    )
    assert read_lines(spark, parse_csv, expected, "x double") == expected


def test_parse_csv_timestamps(spark):
    expected = {
        str(ts): (ts,) for ts in (DST_GAP_TIME, datetime(2024, 2, 29, 23, 59, 59))
    }
    expected |= dict.fromkeys(
        [
            "2025-02-29 10:00:00",
            "2025-01-01 24:00:00",
            "2025-01-01 10:00:60",
            "2025-01-01",
        ]
    )
    expected |= dict.fromkeys(
        ["2025-01-01T10:00:00", "2025-1-1 10:00:00", "2025-01-01 10:00:00.5"]
    )
    assert read_lines(spark, parse_csv, expected, "dt timestamp_ntz") == expected


def test_parse_json_records(spark):
    expected = {
        ' { "text" : "a\\"\\u00e4" , "x" : 1e2 , "n" : -3 } ': (-3, 100.0, 'a"ä'),
        "{}": (None, None, None),
        '{"N": "wrong case", "other": {"n": "deep"}, "x": null}': (None, None, None),
        '{"n": 1, "n": 2}': (2, None, None),
        '{"n": 1, "n": null}': (None, None, None),
        '{"n": "one", "n": 2, "text": " \\" \\\\"}': (2, None, ' " \\'),
        '{"text": 12}': (None, None, "12"),
        '{"text": {"a":["b"]}}': (None, None, '{"a":["b"]}'),
        '{"text": ""}': (None, None, ""),
        **dict.fromkeys(
            [
                "",
                "null",
                "1",
                "[]",
                "[{}]",
                "{",
                "{} x",
                "{}{}",
                "{},{}",
                "{'n': 1}",
                '{"n": 1,}',
            ]
        ),
        **dict.fromkeys(
            [
                '{"n": 1.0}',
                '{"n": 1e1}',
                '{"n": "1"}',
                '{"n": 2147483648}',
                '{"n": 2, "n": "one"}',
            ]
        ),
        **dict.fromkeys(
            [
                '{"x": NaN}',
                '{"x": "NaN"}',
                '{"x": ""}',
                '{"x": 1e999}',
                '{"x": true}',
                '{"x": [1]}',
            ]
        ),
    }
    assert (
        read_lines(spark, parse_json, expected, "n int, x double, text string")
        == expected
    )


def test_parse_json_rejects_line_that_mimics_envelope(spark):
    # This line is deliberately malformed.
    malformed_line = '{"_id":"a"},{"__end_of_line":""}]} junk'
    assert read_lines(spark, parse_json, [malformed_line], "_id string") == {
        malformed_line: None
    }


def test_json_schema_inference(spark):
    lines = [
        '{"whole": 1, "mixed": 1, "quoted": "1", "huge": 9223372036854775808, "power": 1e2, "a\\"b": true}',
        '{"whole": "x", "whole": -2, "mixed": 1.5, "Whole": [], "odd": {}, "none": null, "": {"inner": 1}}',
        '{"odd": 1, "flag": "true", "vast": 1e999}',
        '{"cut": 1',
        '[{"listed": 1}]',
        "{}",
    ]
    expected = [
        ("whole", "bigint", 2),
        ("mixed", "double", 2),
        ("quoted", "string", 1),
        ("huge", "double", 1),
        ("power", "double", 1),
        ("vast", "double", 1),
        ('a"b', "boolean", 1),
        ("Whole", "array", 1),
        ("odd", "string", 2),
        ("none", "string", 0),
        ("", "struct", 1),
        ("flag", "string", 1),
    ]
    assert_same_rows(
        discover_json_schema(create_local_df(spark, zip(lines), "line string")),
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", [files.MAX_BLOCK_LIST_BYTES, 1])
def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, configure, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(files, "MAX_BLOCK_LIST_BYTES", broadcast_limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.files.maxPartitionBytes", 200)
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 501))
    )
    valid_rows = [("long.csv", line_no, "valid", line_no) for line_no in range(2, 501)]
    assert_same_rows(
        read_folder(spark, tmp_path), [("long.csv", 1, "skipped", None), *valid_rows]
    )


def test_materialized_records_avoid_shuffle_for_any_block_count(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(files, "MAX_BLOCK_LIST_BYTES", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    (tmp_path / "areas.csv").write_text("1\n2\nthree\n")
    plan = get_physical_plan(
        NUMBERS_FEED.records(
            materialize_lines(
                scan_text(spark.read, str(tmp_path)), str(tmp_path), NUMBERS_FEED
            )
        )
    )
    other_lines_plan, records_plan = plan.partition("\n\n")[0].split(
        "BroadcastHashJoin LeftOuter"
    )
    assert (
        "- Exchange" in other_lines_plan
        and "- Exchange" not in records_plan
        and "Scan parquet" in records_plan
    )


def test_reads_special_file_names_line_endings_and_gzip(spark, tmp_path):
    content = b"area\r\n2\r\n \r\n4\r4\n5"
    (tmp_path / "a b+c%20.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "day=2").mkdir()
    (tmp_path / "day=2" / "a b+c%20.csv").write_bytes(content)
    lines = [
        (1, "skipped", None),
        (2, "valid", 2),
        (3, "skipped", None),
        (4, "bad", None),
        (5, "valid", 5),
    ]
    expected = [
        (name, *line)
        for name in ("a b+c%20.csv", "day=2/a b+c%20.csv", "packed.csv.gz")
        for line in lines
    ]
    assert_same_rows(read_folder(spark, tmp_path), expected)


def test_restore_files_round_trips_arbitrary_file_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "MOST_LINES_PER_PIECE", 3)
    names = [
        "a.csv",
        "",
        "_hidden",
        ".dot",
        "in/folder",
        "ä *?[x]{y}=%2F~+:",
        "x.gz",
        "x._COPYING_",
        "é" * 300,
    ]
    archive = [
        (name, line_no, str(line_no)) for name in names for line_no in range(7, 0, -1)
    ]
    restore_files(create_local_df(spark, archive, schemas.LINE.toDDL()), str(tmp_path))
    valid_rows = [
        (name, line_no, "valid", line_no) for name, line_no, _ in archive if line_no > 1
    ]
    assert_same_rows(
        read_folder(spark, tmp_path),
        valid_rows + [(name, 1, "skipped", None) for name in names],
    )


def test_restore_files_preserves_trailing_cr_and_adds_no_header(spark, tmp_path):
    restore_files(
        create_local_df(spark, [("a", 2, "2"), ("a", 3, "3\r")], schemas.LINE.toDDL()),
        str(tmp_path),
    )
    assert_same_rows(
        read_folder(spark, tmp_path), [("a", 2, "valid", 2), ("a", 3, "bad", None)]
    )


def test_invalid_message_reports_first_failed_check(spark):
    timestamp = b"2025-08-01 10:00:00"
    expected = {
        None: "null_payload",
        b"\xc3(": "not_utf8",
        timestamp + b",1,2,B,9,\xed\xa0\x80": "not_utf8",
        b"": "too_few_fields",
        b"x,y,z,": "too_few_fields",
        b"x,y,z,,": "bad_time",
        timestamp + b",1,,B,": "bad_number",
        timestamp + b", 1,2,B,9": "bad_number",
        timestamp + b",1,2,B,,9": "empty_key",
        timestamp + b",1,2,,9,more": None,
    }
    decoded_df = decode_messages(
        create_local_df(spark, zip(expected), "payload binary")
    )
    assert dict(decoded_df.select("payload", "reason").collect()) == expected
    assert decoded_df.filter("rdt IS NOT NULL").select(
        "lat", "base", "rdt"
    ).collect() == [(1.0, "", "9")]


def test_sql_decoder_matches_dataframe_decoder(spark, odd_dir):
    register_decoder(spark)
    messages_df = read_table(spark, odd_dir, "pickup_messages").select("payload")
    sql_df = spark.sql(
        "SELECT payload, decode_pickup(payload) FROM {messages}", messages=messages_df
    )
    assert_same_rows(sql_df, decode_messages(messages_df))


def test_schema_validation_reports_all_mismatches(spark):
    df = create_local_df(spark, [], "cid int, clat double, extra string")
    with pytest.raises(
        schemas.SchemaMismatch, match="centres: cid is int, not bigint; clon is missing"
    ):
        schemas.conform(df, schemas.CENTER, "centres")
