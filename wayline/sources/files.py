"""Read folders of text files line by line, and restore them from an archive table.

An input file is either a plain file or, once restored, a ``delivered0=<name>.d`` folder of ``from_line=<n>`` chunks,
which lets multiple tasks write a large file in parallel. Long names continue in ``delivered1`` and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    expr,
    first,
    floor,
    instr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    substring,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from wayline.execution import cached
from wayline.operators.joins import prepare_lookup_table
from wayline.sources.feeds import Feed
from wayline.storage import absolute_path, join_path, materialize

# By default, Spark estimates that opening a file costs as much as reading 4 MB. Parsing is far slower than reading,
# so the default causes skew: tasks with small files sit idle while one task processes all the large ones.
EVEN_TEXT_TASKS = {"spark.sql.files.openCostInBytes": "128k"}
# Broadcasting the block offsets avoids shuffling every line, so they get a higher size limit than other lookups.
MAX_BLOCK_LIST_BYTES = 64 * 2**20
FEWEST_LINES_PER_PIECE = 50_000
MOST_LINES_PER_PIECE = 10_000_000
_CHARACTERS_PER_LEVEL = 240
_BYTE_ORDER_MARK = "\ufeff"
_NAME_LEVEL = "/delivered[0-9]+=([^/]*)[.]d"
_PIECE = "[.]d/from_line=(-?[0-9]+)/[^/]*$"


def scan_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the lines of all files under ``folder``, with each line's source path and block offset.

    Lines end at LF or CRLF. A lone CR remains part of its line, so it cannot shift the line numbers.
    """
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


@contextmanager
def checked_lines(text: DataFrame, folder: str, feed: Feed) -> Iterator[DataFrame]:
    """Parse a batch from ``scan_text`` and cache it for reuse by multiple outputs until the context exits.

    The columns are ``file_name``, ``line_no``, ``status``, ``line`` (non-records only) and the feed's fields.
    ``file_name`` is the file's path relative to the scanned ``folder``.
    """
    with cached(_parse_lines(text, folder, feed)) as lines:
        yield _with_status(lines.join(_block_offsets(lines), ["path", "block"]), feed)


def materialize_lines(text: DataFrame, folder: str, feed: Feed) -> DataFrame:
    """Like ``checked_lines``, but for input of any size: nothing is cached, and valid lines get no ``line_no``.

    Parsed lines are materialized in shared scratch storage. Only non-records are joined to the full block lookup.
    """
    lines = materialize(_parse_lines(text, folder, feed), "lines")
    block_offsets = _block_offsets(lines)
    records = lines.filter("is_record")
    if feed.has_header:
        parseable_headers = block_offsets.filter(
            "first_record + row_to_line = 1"
        ).selectExpr("first_record row", "row_to_line")
        records = records.join(prepare_lookup_table(parseable_headers), "row", "left")
    non_records = lines.filter("is_record IS NOT TRUE").join(
        block_offsets, ["path", "block"]
    )
    return _with_status(
        non_records.unionByName(records, allowMissingColumns=True), feed
    )


def restore_files(archive: DataFrame, folder: str) -> None:
    """Restore files from an archive table (``file_name``, ``line_no``, ``line``), appending them to ``folder``.

    Chunks are sized to give roughly four per core.
    """
    line_count, max_escaped_length = archive.selectExpr(
        "count(*)", "greatest(3 * max(octet_length(file_name)), 1)"
    ).first()
    target_chunk_lines = line_count // (
        4 * archive.sparkSession.sparkContext.defaultParallelism
    )
    lines_per_chunk = min(
        max(target_chunk_lines, FEWEST_LINES_PER_PIECE), MOST_LINES_PER_PIECE
    )
    partition_cols = {
        f"delivered{level}": concat(
            substring("escaped", start + 1, _CHARACTERS_PER_LEVEL), lit(".d")
        )
        for level, start in enumerate(
            range(0, max_escaped_length, _CHARACTERS_PER_LEVEL)
        )
    }
    chunk_window = Window.partitionBy(
        "file_name", floor((col("line_no") - 1) / lines_per_chunk)
    )
    # The reader strips one leading BOM per chunk, so prepend an extra one if the first line starts with its own.
    starts_with_bom = (col("line_no") == col("from_line")) & col("line").startswith(
        _BYTE_ORDER_MARK
    )
    (
        archive.withColumn(
            "from_line", first("line_no").over(chunk_window.orderBy("line_no"))
        )
        .withColumn(
            "line",
            concat(when(starts_with_bom, _BYTE_ORDER_MARK).otherwise(""), "line"),
        )
        .withColumn("escaped", _escape(col("file_name")))
        .withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, "from_line", "line_no")
        .select(*partition_cols, "from_line", "line")
        .write.mode("append")
        .partitionBy(*partition_cols, "from_line")
        # The reader strips one trailing CR per line, so write CRLF to preserve a CR that is part of the data.
        .text(folder, lineSep="\r\n")
    )


def _parse_lines(text: DataFrame, folder: str, feed: Feed) -> DataFrame:
    """Add a ``row`` ID, ``file_name`` and the parsed fields. Raw text is retained only for non-records."""
    restored_name = _unescape(
        array_join(regexp_extract_all("path", lit(_NAME_LEVEL), 1), "")
    )
    relative_path = _relative_path(absolute_path(text.sparkSession, folder))
    parsed = feed.parse(text.withColumn("row", monotonically_increasing_id()))
    with_file_name = parsed.withColumn(
        "file_name", when(_is_file_chunk(), restored_name).otherwise(relative_path)
    )
    return with_file_name.withColumn("line", expr("IF(is_record, NULL, line)"))


def _with_status(lines: DataFrame, feed: Feed) -> DataFrame:
    numbered = lines.withColumn("line_no", col("row") + col("row_to_line"))
    return numbered.select(
        "file_name",
        "line_no",
        feed.status().alias("status"),
        "line",
        *feed.schema.names,
    )


def _block_offsets(lines: DataFrame) -> DataFrame:
    """Build a lookup table of each block's ``first_record`` and the offset from its row IDs to line numbers.

    Each block is read sequentially by a single task, so its row IDs are consecutive and no sort is needed.
    """
    blocks = lines.groupBy("path", "block").agg(
        F.min("row").alias("first_row"),
        F.min(when(col("is_record"), col("row"))).alias("first_record"),
        count("*").alias("lines"),
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("path").orderBy("block")
    ) - col("lines")
    first_line = when(
        _is_file_chunk(), regexp_extract("path", _PIECE, 1).cast("long")
    ).otherwise(1)
    row_to_line = (first_line + lines_before - col("first_row")).alias("row_to_line")
    return prepare_lookup_table(
        blocks.select("path", "block", "first_record", row_to_line),
        MAX_BLOCK_LIST_BYTES,
    )


def _is_file_chunk() -> Column:
    return col("path").rlike(_PIECE)


def _relative_path(folder: str) -> Column:
    """Return the ``path`` URI relative to ``folder``, or its basename if ``folder`` is a glob or the file itself."""
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    prefix = join_path(folder, "")
    start = instr(path, prefix)
    return when(start > 0, substr(path, start + len(prefix))).otherwise(
        substring_index(path, "/", -1)
    )


def _escape(name: Column) -> Column:
    """Percent-encode a name, using ``~`` instead of ``%`` to avoid double encoding by Spark or in a URI."""
    return replace(replace(url_encode(name), lit("*"), lit("%2A")), lit("%"), lit("~"))


def _unescape(escaped: Column) -> Column:
    return url_decode(replace(escaped, lit("~"), lit("%")))
