"""Byte-level BPE: encode texts to token ids with the ``tokenizers`` library, and decode ids back to texts.

The library merges characters, so each byte is mapped to one printable character. A vocabulary is stored as a rank
file with one line per token: its Base64-encoded bytes, a space and its id.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from wayline.llm.blocks import (
    SPACE,
    WHITESPACE,
    Fields,
    byte_view,
    from_byte_view,
    lengths_to_offsets,
    sanitize_text,
    with_block_fields,
)

MAX_TOKENS = 2**20
_REMEMBERED_CHUNKS = 400_000
_LONGEST_REMEMBERED = 32
_CHUNKS_PER_CALL = 256
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*WHITESPACE, 0xC2, 0xE1, 0xE2, 0xE3])
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

Vocabulary = tuple[str, ...]


def _build_byte_characters() -> str:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points starting at 256."""
    code_points = count(256)
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != SPACE else next(code_points))
        for byte in range(256)
    )


BYTE_CHARACTERS = _build_byte_characters()


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file and return its tokens ordered by id, each encoded with ``BYTE_CHARACTERS``."""
    with open(path, "rb") as lines:
        ranked = sorted(
            (int(rank), base64.b64decode(token))
            for token, rank in map(bytes.split, lines)
        )
    if len(ranked) > MAX_TOKENS or [rank for rank, _ in ranked] != list(
        range(len(ranked))
    ):
        raise ValueError(
            f"{path} must number at most {MAX_TOKENS} tokens from 0, without gaps"
        )
    vocabulary = tuple(
        token.decode("latin-1").translate(BYTE_CHARACTERS) for _, token in ranked
    )
    if not set(BYTE_CHARACTERS) <= set(vocabulary):
        raise ValueError(f"{path} lacks tokens for single bytes")
    return vocabulary


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = False,
    round_trip: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add ``token_ids`` for each full text, plus ``token_starts`` and ``token_ends`` if ``offsets`` is set.

    Offsets are in code points and end-exclusive; a token containing part of a character spans the whole character.
    ``round_trip`` adds ``decoded_bytes``, avoiding the second Python process per task that a separate ``decode`` needs.

    Special tokens are neither added nor recognised. A null or empty text has no tokens. All rows, including
    duplicates, are preserved and processed independently, so empty input gives empty output. Existing columns with
    the same names are replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_block(texts: pa.Array) -> Fields:
        encoded = _get_encoder(broadcast_vocab.value).encode(texts, offsets)
        return (
            {**encoded, **_decode(encoded["token_ids"], broadcast_vocab.value)}
            if round_trip
            else encoded
        )

    fields = ["token_ids array<int>"]
    if offsets:
        fields += ["token_starts array<int>", "token_ends array<int>"]
    if round_trip:
        fields.append("decoded_bytes binary")
    return with_block_fields(docs, sanitize_text(text), encode_block, ", ".join(fields))


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids, adding ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens. Truncated characters
    and null or unknown ids become U+FFFD in the text. A null list is treated as empty. All rows are preserved, and
    existing columns with the same names are replaced.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    ids = coalesce(col(token_ids), array())
    decoded = with_block_fields(
        df,
        ids,
        lambda id_lists: _decode(id_lists, broadcast_vocab.value),
        "decoded_bytes binary",
    )
    return decoded.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


class _Encoder:
    """Splits blocks into chunks at token boundaries and caches their ids, so frequent words are tokenized once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        token_to_id = {token: rank for rank, token in enumerate(vocabulary)}
        splits = (
            (token[:i], token[i:]) for token in vocabulary for i in range(1, len(token))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in token_to_id and right in token_to_id
        ]
        self._tokenizer = Tokenizer(
            models.BPE(token_to_id, merges, ignore_merges=True, cache_capacity=0)
        )
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        self._token_bytes = np.array([len(token) for token in vocabulary])
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, offsets: bool) -> Fields:
        data, text_offsets = byte_view(texts)
        boundaries = _chunk_offsets(data, text_offsets)
        chunks = from_byte_view(data, boundaries).dictionary_encode()
        distinct = (
            chunks.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        packed, chunk_offsets = byte_view(
            pa.array(self._packed_ids(distinct), pa.large_binary()).take(chunks.indices)
        )
        ids = packed.view(np.int32)
        token_offsets = chunk_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        fields = {"token_ids": ids}
        if offsets:
            fields |= _character_offsets(
                data,
                text_offsets,
                lengths_to_offsets(self._token_bytes[ids]),
                token_offsets,
            )
        return {
            name: pa.ListArray.from_arrays(token_offsets, values)
            for name, values in fields.items()
        }

    def _packed_ids(self, chunks: Sequence[str]) -> list[bytes]:
        packed_ids = list(map(self._remembered.get, chunks))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _CHUNKS_PER_CALL):
            batch_indices = cache_misses[start : start + _CHUNKS_PER_CALL]
            for index, ids in zip(
                batch_indices,
                self._tokenize([chunks[index] for index in batch_indices]),
            ):
                packed_ids[index] = ids
                if (
                    len(self._remembered) < _REMEMBERED_CHUNKS
                    and len(chunks[index]) <= _LONGEST_REMEMBERED
                ):
                    self._remembered[chunks[index]] = ids
        return packed_ids

    def _tokenize(self, chunks: list[str]) -> list[bytes]:
        [encoding] = self._tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        chunk_offsets = lengths_to_offsets([len(chunk.encode()) for chunk in chunks])
        packed = ids.tobytes()
        boundaries = 4 * np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), chunk_offsets
        )
        return [packed[start:stop] for start, stop in pairwise(boundaries.tolist())]


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    """Return the Python worker's cached encoder, so that its chunk cache is reused across tasks."""
    return _Encoder(vocabulary)


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk boundaries. The pre-tokenizer always splits before a space that is not followed by whitespace."""
    spaces = np.flatnonzero(data[:-1] == SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_MAY_START_WHITESPACE[data[spaces + 1]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _character_offsets(
    data: np.ndarray,
    text_offsets: np.ndarray,
    byte_offsets: np.ndarray,
    token_offsets: np.ndarray,
) -> Fields:
    is_char_start = (data & 0xC0) != 0x80
    char_offsets = lengths_to_offsets(is_char_start).astype(np.int32)
    text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(token_offsets))
    return {
        "token_starts": char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts,
        "token_ends": char_offsets[byte_offsets[1:]] - text_starts,
    }


@lru_cache(maxsize=1)
def _get_token_bytes(vocabulary: Vocabulary) -> pa.LargeBinaryArray:
    """Return the bytes of each token, with a final replacement entry for unknown ids."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
    }
    tokens = [token.translate(char_to_byte).encode("latin-1") for token in vocabulary]
    return pa.array([*tokens, _REPLACEMENT_BYTES], pa.large_binary())


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> Fields:
    ids = id_lists.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
    unknown_id = len(vocabulary)
    data, byte_offsets = byte_view(
        _get_token_bytes(vocabulary).take(
            np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
        )
    )
    return {
        "decoded_bytes": from_byte_view(
            data,
            byte_offsets[lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())],
        )
    }
