"""Working on texts inside a task, a block of bounded size at a time.

A block is an Arrow array of whole texts. Its bytes lie in one buffer, so NumPy can treat all of them at once.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wayline.execution import ship_library
from wayline.llm.columns import coalesce_empty, unique_column_name

BLOCK_BYTES = 2**20
WHITESPACE = b" \t\n\v\f\r"
SPACE = ord(" ")

Fields = Mapping[str, np.ndarray | pa.Array | list]


def make_translation_table(separators: bytes, lower: bool = False) -> bytes:
    """A translation for ``split_words`` that turns the separators into spaces, and A-Z into a-z if asked to."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE_TABLE = make_translation_table(WHITESPACE)
LOWERCASE_TABLE = make_translation_table(WHITESPACE, lower=True)
_LETTERS_ONLY_TABLE = make_translation_table(
    bytes(byte for byte in range(128) if chr(byte) not in string.ascii_letters)
)


def sanitize_text(text: Column | str) -> Column:
    """A text as tasks expect it: null is empty, and bytes that are no UTF-8 are replacement characters."""
    return make_valid_utf8(coalesce_empty(text))


def with_block_fields(
    rows: DataFrame, values: Column, compute: Callable[[pa.Array], Fields], fields: str
) -> DataFrame:
    """Add the columns ``fields``, which ``compute`` derives from each block of ``values``, replacing namesakes.

    Only ``values`` travel to Python, and nothing is shuffled.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in iter_block_slices(batch):
                found = compute(batch[part])
                columns = [
                    pa.array(found[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    ship_library(rows.sparkSession)
    computed = arrow_udf(compute_blocks, schema)
    result = unique_column_name(rows, "computed")
    # Coming out of a generator, the result is not computed again for each later filter on it.
    extended = rows.withColumn(result, explode(array(computed(values))))
    return extended.withColumns(
        {name: col(result)[name] for name in schema.names}
    ).drop(result)


def iter_block_slices(values: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut texts into runs of up to ``size`` bytes, or lists into as many items. A longer one stands alone."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and their offsets."""
    wide = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = wide.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The pieces of ``data`` between the offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Each byte replaced by its entry in a table of 256."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def count_per_segment(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many positions are marked in each piece."""
    return np.diff(np.searchsorted(np.flatnonzero(marked), offsets))


@dataclass(frozen=True)
class Words:
    """The words of a block in order, and the ``offsets`` at which those of each text start."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """The different words, and each word's place among them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, table: bytes = PRESERVE_CASE_TABLE) -> Words:
    """The runs of bytes other than spaces, after translating the texts by a ``byte_table``."""
    data, text_offsets = byte_view(texts)
    data = translate(data, table)
    in_word = data != SPACE
    continues = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
        : len(data) + 1
    ]
    continues[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    lasts = np.flatnonzero(in_word & ~continues[1:])
    return Words(
        from_byte_view(data[in_word], lengths_to_offsets(lasts + 1 - starts)),
        np.searchsorted(starts, text_offsets),
    )


def letter_words(texts: pa.Array) -> Words:
    """The runs of letters, of any script, in lower case."""
    without_wide_signs = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " ")
    return split_words(pc.utf8_lower(without_wide_signs), _LETTERS_ONLY_TABLE)


def append_spaces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ``byte_view`` of the words with one space after each."""
    data, offsets = byte_view(words)
    spaced_offsets = offsets + np.arange(len(offsets))
    in_word = np.ones(spaced_offsets[-1], bool)
    in_word[spaced_offsets[1:] - 1] = False
    spaced = np.full(len(in_word), SPACE, np.uint8)
    spaced[in_word] = data
    return spaced, spaced_offsets
