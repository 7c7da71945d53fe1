"""Tests for streaming sink tables with exactly-once batch writes."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from wayline.execution import create_local_df
from wayline.streaming.runner import Batch
from wayline.streaming.tables import (
    AppendTable,
    KeyedTable,
    ResultTable,
    keep_latest_by_key,
)

TABLE_SCHEMA = "key string, version int, value string, n bigint"


@pytest.fixture
def table(tmp_path):
    return KeyedTable(
        str(tmp_path),
        TABLE_SCHEMA,
        keep_latest_by_key(["key"], ["version"], n=F.sum),
        part_sizes=(1, 2, 4),
    )


def rows(spark, *records):
    return create_local_df(spark, [(*record, 1) for record in records], TABLE_SCHEMA)


def test_upsert_keeps_highest_version_regardless_of_batch_order(spark, table):
    assert table.read(spark).isEmpty()
    table.upsert(
        rows(spark, ("a", 5, "newest"), ("b", 1, "old"), (None, 1, "no key")),
        Batch("w", 0),
    )
    table.upsert(rows(spark, ("a", 3, "late"), ("b", 2, None)), Batch("w", 1))
    assert_same_rows(
        table.read(spark),
        [("a", 5, "newest", 2), ("b", 2, None, 2), (None, 1, "no key", 1)],
    )


def test_upsert_is_idempotent_and_reads_use_compacted_parts(spark, table):
    for batch_id in (0, 0, 1, 1, 2, 3, 3, 4, 5, 6):
        table.upsert(rows(spark, ("a", batch_id, "x")), Batch("w", batch_id))
    assert_same_rows(table.read(spark), [("a", 6, "x", 7)])
    active_parts = {Path(file).parent.name for file in table.read(spark).inputFiles()}
    superseded_parts = {Path(path).name for path in table.superseded(spark)}
    assert (
        len(active_parts) == 3
        and len(superseded_parts) == 7
        and active_parts.isdisjoint(superseded_parts)
    )


def test_table_does_not_depend_on_superseded_parts(spark, table):
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.upsert(rows(spark, ("a", batch_id, "x")), Batch("w", batch_id))
        for path in table.superseded(spark):
            Path(path, "_SUCCESS").unlink(missing_ok=True)
    assert_same_rows(table.read(spark), [("a", 4, "x", 5)])


def test_uncommitted_batch_is_ignored_and_rewritten_on_retry(spark, table, tmp_path):
    table.upsert(rows(spark, ("a", 1, "half")), Batch("w", 0))
    next(tmp_path.rglob("_SUCCESS")).unlink()
    assert table.read(spark).isEmpty()
    table.upsert(rows(spark, ("a", 1, "whole")), Batch("w", 0))
    assert_same_rows(table.read(spark), [("a", 1, "whole", 1)])


def test_upsert_raises_when_earlier_batches_are_missing(spark, table):
    with pytest.raises(ValueError, match="lacks batches"):
        table.upsert(rows(spark, ("a", 1, "x")), Batch("w", 3))


def test_result_table_accepts_updates_from_one_writer_only(spark, tmp_path):
    result_table = ResultTable(str(tmp_path), TABLE_SCHEMA, ("key",))
    result_table.update(rows(spark, ("a", 9, "first")), Batch("w", 0))
    result_table.update(rows(spark, ("a", 1, "second")), Batch("w", 1))
    assert_same_rows(result_table.read(spark), [("a", 1, "second", 1)])
    with pytest.raises(ValueError, match="another checkpoint"):
        result_table.update(rows(spark), Batch("other", 0))


def test_append_is_idempotent_per_batch(spark, tmp_path):
    append_table = AppendTable(str(tmp_path), TABLE_SCHEMA)
    for batch in (Batch("w", 0), Batch("w", 0), Batch("w", 1), Batch("other", 0)):
        append_table.append(rows(spark, ("a", batch.number, batch.writer)), batch)
    assert_same_rows(
        append_table.read(spark),
        [("a", 0, "w", 1), ("a", 1, "w", 1), ("a", 0, "other", 1)],
    )


def test_compaction_preserves_rows_and_cleans_up_only_current_run_parts(
    spark, tmp_path
):
    previous_run = AppendTable(
        str(tmp_path), TABLE_SCHEMA, part_sizes=(1, 4), retention_seconds=0
    )
    previous_run.append(rows(spark, ("a", 0, "x")), Batch("w", 0))
    current_run = replace(previous_run)
    for batch_id in range(1, 5):
        current_run.append(
            rows(spark, *[("a", batch_id, "x")] * (batch_id % 3)), Batch("w", batch_id)
        )
    assert (
        sorted(row.version for row in current_run.read(spark).collect())
        == [0, 1, 2, 2, 4]
        and current_run.data_files(spark) == 2
    )
    assert [Path(path).name for path in current_run.superseded(spark)] == [
        "000000000-000000001"
    ]


def test_interrupted_compaction_keeps_rows_readable_and_completes_on_retry(
    spark, table, tmp_path
):
    for batch_id in (0, 1):
        table.upsert(rows(spark, ("a", batch_id, "x")), Batch("w", batch_id))
    (tmp_path / "writer=w" / "000000000-000000002" / "_SUCCESS").unlink()
    for expected_file_count in (2, 1):
        assert_same_rows(table.read(spark), [("a", 1, "x", 2)])
        assert table.data_files(spark) == expected_file_count
        table.upsert(rows(spark, ("a", 1, "x")), Batch("w", 1))
