"""The three text feeds and the rules that classify each input line as valid, bad or skipped."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trim, when
from pyspark.sql.types import StructField, StructType

from wayline.sources import schemas
from wayline.sources.csv_lines import parse_csv
from wayline.sources.json_lines import parse_json

VALID, BAD, SKIPPED = "valid", "bad", "skipped"
_PARSERS = {"csv": parse_csv, "json": parse_json}


@dataclass(frozen=True)
class Feed:
    """The format and schema of a feed. ``written_as`` maps column names to JSON field names where they differ."""

    name: str
    schema: StructType
    format: Literal["csv", "json"]
    has_header: bool = False
    written_as: Mapping[str, str] = field(default_factory=dict)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse the ``line`` column, adding ``is_record`` and the columns of the feed's schema."""
        source_fields = [
            StructField(self.written_as.get(f.name, f.name), f.dataType)
            for f in self.schema
        ]
        parsed = _PARSERS[self.format](lines, StructType(source_fields))
        return parsed.toDF(*lines.columns, "is_record", *self.schema.names)

    def status(self) -> Column:
        """Classify a parsed, numbered line as valid, bad or skipped (a blank line or file header)."""
        is_header = lit(self.has_header) & (col("line_no") == 1)
        return (
            when(is_header, SKIPPED)
            .when(col("is_record"), VALID)
            .when(_is_blank(), SKIPPED)
            .otherwise(BAD)
        )

    def records(self, lines: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select ``passthrough_cols``, followed by the feed's columns, from the valid lines."""
        return lines.filter(col("status") == VALID).select(
            *passthrough_cols, *self.schema.names
        )


FLIGHT_FEED = Feed("flight", schemas.FLIGHT, "json", written_as={"dofw": "dofW"})
PICKUP_FEED = Feed("pickup", schemas.PICKUP, "csv")
FIRE_FEED = Feed("fire", schemas.FIRE_DETECTION, "csv", has_header=True)
FEEDS = {feed.name: feed for feed in (FLIGHT_FEED, PICKUP_FEED, FIRE_FEED)}


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the file name, line number and raw text of each bad line, so it can be located and fixed."""
    return lines.filter(col("status") == BAD).select("file_name", "line_no", "line")


def line_counts(lines: DataFrame) -> DataFrame:
    """Return each file's total line count, counts by status and first bad line number."""
    status = col("status")
    return lines.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        *[
            count_if(status == value).alias(f"{value}_lines")
            for value in (SKIPPED, VALID, BAD)
        ],
        F.min(when(status == BAD, col("line_no"))).alias("first_bad_line"),
    )


def _is_blank() -> Column:
    return trim("line") == ""
