"""Console preview of cluster-enriched pickups, for testing a source or model."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from wayline.execution import create_local_df
from wayline.sources.messages import valid_messages
from wayline.streaming.inputs import StreamSource
from wayline.streaming.pickups import read_enriched_stream
from wayline.streaming.runner import Batch, StopCondition, run_stream

ROWS_PER_BATCH = 20
_PREVIEW_COLUMNS = ("_id", "dt", "lat", "lon", "base", "cid", "clat", "clon")
_TITLE = "Batch "
_SEPARATOR = " | "
_WITHHELD = "(further rows are not shown)"
# Longer than any number or timestamp, so only free text is truncated.
_MAX_VALUE_LENGTH = 32


def print_pickups(
    spark: SparkSession,
    source: StreamSource,
    model_folder: str,
    checkpoint: str,
    until: StopCondition = StopCondition.DRAINED,
) -> None:
    """Print the first 20 enriched pickups of each micro-batch to the console, skipping bad messages."""
    preview_pickups(
        spark, source, model_folder, checkpoint, until, partial(print, flush=True)
    )


def preview_pickups(
    spark: SparkSession,
    source: StreamSource,
    model_folder: str,
    checkpoint: str,
    until: StopCondition,
    on_preview: Callable[[str], None],
) -> None:
    """Call ``on_preview`` with each micro-batch's preview: batch number, header, rows and any truncation notice."""

    def preview_batch(enriched: DataFrame, batch: Batch) -> None:
        columns = [
            substring(col(name).cast("string"), 1, _MAX_VALUE_LENGTH)
            for name in _PREVIEW_COLUMNS
        ]
        rows = enriched.select(*columns).take(ROWS_PER_BATCH + 1)
        lines = [
            _SEPARATOR.join(map(_escape_value, row))
            for row in [_PREVIEW_COLUMNS, *rows[:ROWS_PER_BATCH]]
        ]
        on_preview(
            "\n".join(
                [
                    f"{_TITLE}{batch.number}",
                    *lines,
                    *[_WITHHELD] * (len(rows) > ROWS_PER_BATCH),
                ]
            )
        )

    run_stream(
        valid_messages(read_enriched_stream(spark, source, model_folder)),
        preview_batch,
        checkpoint,
        until,
    )


def read_previews(spark: SparkSession, previews: list[str]) -> DataFrame:
    """Parse ``preview_pickups`` output into rows, each with its batch number, position in the batch and raw line."""
    rows = []
    for preview in previews:
        title, _header, *lines = preview.removesuffix(f"\n{_WITHHELD}").split("\n")
        batch_no, has_more = int(title.removeprefix(_TITLE)), preview.endswith(
            _WITHHELD
        )
        rows += [
            (batch_no, pos, line, line.split(_SEPARATOR), has_more)
            for pos, line in enumerate(lines, start=1)
        ]
    preview_df = create_local_df(
        spark,
        rows,
        "batch_no int, pos int, line string, values array<string>, has_more boolean",
    )
    types = {"dt": "timestamp_ntz", "lat": "double", "lon": "double", "cid": "bigint"}
    columns = [
        col("values")[_PREVIEW_COLUMNS.index(name)].cast(dtype).alias(name)
        for name, dtype in types.items()
    ]
    return preview_df.select("batch_no", "pos", "line", *columns, "has_more")


def _escape_value(value: str) -> str:
    """Escape untrusted text so it cannot break the layout or inject terminal control codes."""
    return value.encode("unicode_escape").decode().replace("|", r"\x7c")
