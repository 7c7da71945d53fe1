"""Train a trigram language model on a full corpus and score texts with it.

The model is unpruned and grows with the corpus, so it is sharded into one trie file per shard. No task holds more
than one shard. Trigrams are shuffled to their shard as packed payloads for both counting and scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from wayline.execution import session_defaults, ship_library
from wayline.llm import ngram_trie, parcels
from wayline.llm.blocks import sanitize_text
from wayline.llm.ngram_lexicon import (
    RARE,
    NUM_HOT_WORDS,
    Lexicon,
    count_tokens,
    collect_lexicon,
    is_split_pair,
    shards_of,
    iter_text_blocks,
)
from wayline.llm.ngram_trie import QUANTISATION_STEPS, SmoothingWeights, Trie
from wayline.llm.routing import FAN_OUT, MESSAGE_SCHEMA, Router, exchange, messages
from wayline.storage import (
    join_path,
    make_folder,
    materialize,
    new_version,
    latest_version,
    create_scratch_folder,
)

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
# Fixed-point unit for logarithms. Integer sums are deterministic regardless of payload order.
_LOG_UNIT = 2.0**-32
_LEXICON_FILE = "lexicon.arrow"
_EMPTY_TRIGRAM_PAYLOAD = parcels.pack(np.zeros((4, 0), np.int64))
# Each step is materialized, so Spark can clean up its shuffle files as soon as it finishes. The JVM and Python both
# hold several copies of each batch, so batches are kept within the block size.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
}


@dataclass(frozen=True)
class NgramModel:
    """A sharded trigram model: a broadcast lexicon (20 bytes per frequent word) and a folder of shard files."""

    lexicon: Broadcast
    smoothing: SmoothingWeights
    folder: str
    shards: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load the latest complete model that ``fit_ngram_model`` saved in ``folder``."""
        version = latest_version(spark, folder)
        if version is None:
            raise FileNotFoundError(f"there is no saved language model in {folder}")
        path = make_folder(spark, version.path)
        sections = ngram_trie.memory_map_sections(join_path(path, _LEXICON_FILE))
        (*totals, shards), smoothing = sections.pop("sizes").tolist(), SmoothingWeights(
            *sections.pop("smoothing").tolist()
        )
        return cls(
            spark.sparkContext.broadcast(Lexicon(*totals, **sections)),
            smoothing,
            path,
            shards,
        )

    def shard_file(self, shard_id: int) -> str:
        """Return the path of a shard's trie file."""
        return join_path(self.folder, f"{shard_id:09}.trie")

    def trie(self, shard_id: int, lookups: int = 0) -> Trie:
        """Open a shard's trie inside a task. ``lookups`` is the minimum number of lookups expected."""
        return Trie(
            ngram_trie.memory_map_sections(self.shard_file(shard_id)),
            self.lexicon.value,
            self.smoothing,
            lookups,
        )

    def route(self, fan_out: int) -> Router:
        """Create a router that sends trigrams to their shards."""
        return Router(partial(shards_of, shards=self.shards), self.shards, fan_out)

    @property
    def train_tokens(self) -> int:
        """Number of tokens in the training corpus."""
        return self.lexicon.value.tokens


def fit_ngram_model(
    docs: DataFrame,
    strength: float = 16.0,
    folder: str | None = None,
    tokens_per_shard: int = 1_000_000,
    max_frequent: int = 2**20,
    text: str = "text",
    fan_out: int = FAN_OUT,
) -> NgramModel:
    """Count all trigrams in the full texts and save the model to ``folder`` (default: shared scratch storage).

    Null or empty text counts as one boundary token, and rows are not deduplicated. A model trained on empty input
    gives every token probability 1. ``tokens_per_shard``, ``max_frequent`` and ``fan_out`` only control how the work
    is distributed and do not affect scores.
    """
    if strength <= 0:
        raise ValueError(
            f"the strength of the smoothing must be positive, not {strength}"
        )
    spark = docs.sparkSession
    texts_df = docs.select(sanitize_text(text).alias("text"))
    folder = folder or create_scratch_folder(spark, "ngram-model")
    ship_library(spark)
    with session_defaults(spark, _LOW_FOOTPRINT_CONF), new_version(
        spark, folder
    ) as path:
        vocab_df = materialize(count_tokens(texts_df), "vocabulary")
        lexicon = collect_lexicon(vocab_df, max_frequent)
        shards = lexicon.tokens // tokens_per_shard + 1
        model = NgramModel(
            spark.sparkContext.broadcast(lexicon),
            SmoothingWeights(strength),
            make_folder(spark, path),
            shards,
        )
        _write_shards(texts_df, vocab_df, model, model.route(fan_out), tokens_per_shard)
        vocab_sections = {
            "hashes": lexicon.hashes,
            "keys": lexicon.keys,
            "counts": lexicon.counts,
        }
        metadata = {
            "sizes": [lexicon.tokens, lexicon.distinct_tokens, shards],
            "smoothing": [strength],
        }
        ngram_trie.write_sections(
            vocab_sections | metadata, join_path(model.folder, _LEXICON_FILE)
        )
    return model


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score the full text of each row in ``docs``, returning the ``keep`` columns and the scores.

    ``score`` is the text's log10 probability and ``base_score`` is its unigram-only equivalent. ``n_tokens`` counts
    the words plus the boundary token, and ``n_known`` counts those seen in training. Null text is treated as empty.
    No unique key is required, so rows with null or duplicate ids are scored normally. Score columns overwrite
    ``keep`` columns of the same name, and empty input gives empty output. Scores are computed eagerly and
    materialized in shared scratch storage.
    """
    passthrough = struct(
        *[name for name in keep if name.lower() not in SCORE_COLUMNS],
        lit(0).alias("score"),
    )
    input_df = docs.select(
        passthrough.alias("carried"), sanitize_text(text).alias("text")
    )
    # Responses are matched to rows by position within a block, so a retried task must produce identical blocks.
    sorted_df = input_df.sortWithinPartitions(
        xxhash64(col("carried").cast("string"), "text")
    )
    lexicon = model.lexicon
    request_router = model.route(fan_out)
    response_router = Router(_get_block_ids, model.shards, fan_out)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(iter_text_blocks(batches)):
            requests = _build_lookup_requests(
                block, lexicon.value, TaskContext.get().partitionId(), block_index
            )
            yield _build_block_manifest(block, requests, lexicon.value)
            yield request_router.dispatch(requests)

    def handle_requests(
        shard_id: int, request_batches: Iterator[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        trie = None
        for requests in request_batches:
            trie = trie or model.trie(shard_id, requests.shape[1])
            costs, counts = trie.look_up(requests[:3])
            yield response_router.dispatch(
                _sums_by_row(requests, 0, counts * (requests[0] >= RARE), costs)
            )

    ship_library(docs.sparkSession)
    responses_df = response_router.relay(
        exchange(
            request_router.relay(sorted_df.mapInArrow(emit_requests, MESSAGE_SCHEMA)),
            handle_requests,
        )
    )
    totals_schema = StructType(
        [
            input_df.schema["carried"],
            *StructType.fromDDL("tokens long, known long, logs long, cost long"),
        ]
    )
    with session_defaults(docs.sparkSession, _LOW_FOOTPRINT_CONF):
        totals_df = materialize(
            responses_df.groupBy("address").applyInArrow(
                _aggregate_responses, totals_schema
            ),
            "ngram-scores",
        )
    scores = {
        "n_tokens": col("tokens"),
        "n_known": col("known"),
        "base_score": col("logs") * _LOG_UNIT
        + col("tokens") * math.log10(lexicon.value.chance(0)),
        "score": -col("cost") / QUANTISATION_STEPS,
    }
    passthrough_cols = [
        col("carried")[name].alias(name)
        for name in input_df.schema["carried"].dataType.names[:-1]
    ]
    return totals_df.select(
        *passthrough_cols, *[column.alias(name) for name, column in scores.items()]
    )


def _write_shards(
    texts_df: DataFrame,
    vocab_df: DataFrame,
    model: NgramModel,
    router: Router,
    tokens_per_shard: int,
) -> None:
    """Build and write one shard per task. Retries are idempotent because each file depends only on the counts."""
    rare_contexts_df, hot_bigrams = _compute_cross_shard_counts(
        texts_df, vocab_df, model.lexicon, model.shards
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, contexts = _merge_shard_counts(batches, tokens_per_shard)
        sections = ngram_trie.build(
            trigrams, contexts, hot_bigrams, model.lexicon.value, model.smoothing
        )
        ngram_trie.write_sections(
            sections, model.shard_file(TaskContext.get().partitionId())
        )
        yield from ()

    shard_inputs_df = _build_trigram_payloads(
        texts_df, model.lexicon, router
    ).unionByName(rare_contexts_df, allowMissingColumns=True)
    partitioned_df = shard_inputs_df.repartitionById(
        model.shards, col("shard").cast("int")
    )
    partitioned_df.mapInArrow(write_shard, "shard long").collect()


def _compute_cross_shard_counts(
    texts_df: DataFrame, vocab_df: DataFrame, lexicon: Broadcast, shards: int
) -> tuple[DataFrame, np.ndarray]:
    """Compute global counts of rare context words and hot bigrams, which shards cannot derive locally."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bigram_counts = np.zeros(NUM_HOT_WORDS**2, np.int64)
        for block in iter_text_blocks(batches):
            trigrams = lexicon.value.trigrams(block["text"])
            word, prev_word = trigrams[:2].compress(is_split_pair(trigrams), axis=1)
            bigram_counts += np.bincount(
                word * NUM_HOT_WORDS + prev_word, minlength=len(bigram_counts)
            )
            with_rare_context = trigrams.compress(trigrams[1] >= RARE, axis=1)
            yield pa.record_batch(
                {
                    "key": with_rare_context[1],
                    "value": shards_of(with_rare_context, shards).astype(np.int64),
                }
            )
        yield pa.record_batch(
            {
                "key": np.flatnonzero(bigram_counts),
                "value": bigram_counts[bigram_counts > 0],
            }
        )

    partials_df = materialize(
        texts_df.mapInArrow(scan_partition, "key long, value long"), "ngram-contexts"
    )
    rare_contexts_df = (
        partials_df.filter(col("key") >= RARE).toDF("hash", "shard").distinct()
    )
    bigram_totals = (
        partials_df.filter(col("key") < RARE).groupBy("key").sum("value").toArrow()
    )
    bigrams, counts = (column.to_numpy() for column in bigram_totals.columns)
    return rare_contexts_df.join(vocab_df, "hash"), np.array(
        [*np.divmod(bigrams, NUM_HOT_WORDS), counts]
    )


def _build_trigram_payloads(
    texts_df: DataFrame, lexicon: Broadcast, router: Router
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            keys = lexicon.value.trigrams(block["text"])[:3]
            yield router.dispatch(
                parcels.sum_counts_by_key(keys, np.ones_like(keys[0]))
            )

    return router.relay(
        texts_df.mapInArrow(count_partition, MESSAGE_SCHEMA)
    ).selectExpr("address AS shard", "parcel")


def _merge_shard_counts(
    batches: Iterator[pa.RecordBatch], expected_entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's trigram and rare context counts, merging duplicate trigrams whenever the buffer fills."""
    buffer = [_EMPTY_TRIGRAM_PAYLOAD]
    contexts = [np.zeros((2, 0), np.int64)]
    num_buffered = 0
    merge_threshold = 2 * expected_entries
    for batch in batches:
        contexts.append(
            np.array([batch[name].drop_null().to_numpy() for name in ("hash", "count")])
        )
        for payload in batch["parcel"].drop_null().to_pylist():
            buffer.append(payload)
            num_buffered += parcels.count_entries(payload)
            if num_buffered > merge_threshold:
                entries = parcels.unpack(*buffer)
                buffer = [
                    parcels.pack(parcels.sum_counts_by_key(entries[:3], entries[3]))
                ]
                num_buffered = parcels.count_entries(buffer[0])
                merge_threshold = max(merge_threshold, 2 * num_buffered)
    return parcels.unpack(*buffer), np.hstack(contexts)


def _build_lookup_requests(
    block: pa.RecordBatch, lexicon: Lexicon, partition_id: int, block_index: int
) -> np.ndarray:
    """Return a (6, num_tokens) array of trigram keys and the row, partition and block to route each response to."""
    trigrams = lexicon.trigrams(block["text"])
    return np.vstack(
        [
            trigrams,
            np.broadcast_to([[partition_id], [block_index]], (2, trigrams.shape[1])),
        ]
    )


def _get_block_ids(sums: np.ndarray) -> np.ndarray:
    _, partition_id, block_index = sums[:3]
    return block_index << 32 | partition_id


def _build_block_manifest(
    block: pa.RecordBatch, requests: np.ndarray, lexicon: Lexicon
) -> pa.RecordBatch:
    """Build a message with the block's passthrough rows in ``note`` and the sums that need no shard lookup."""
    sums = _sums_by_row(requests, 1, lexicon.frequent_counts(requests[0]), 0)
    rows = block.select(["carried"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return messages(
        *parcels.partition_by_address(sums, _get_block_ids(sums)),
        sink.getvalue().to_pybytes(),
    )


def _sums_by_row(
    requests: np.ndarray,
    tokens_per_request: int,
    counts: np.ndarray,
    costs: np.ndarray | int,
) -> np.ndarray:
    """Aggregate consecutive requests from the same row.

    Return each run's origin (row, partition, block) and its sums of tokens, known tokens, log10(count + 1) and cost.
    """
    origins = requests[3:]
    log_counts = np.rint(np.log10(counts + 1) / _LOG_UNIT).astype(np.int64)
    starts = parcels.find_run_starts(origins)
    terms = np.broadcast_arrays(tokens_per_request, np.sign(counts), log_counts, costs)
    return np.vstack(
        [
            origins.take(starts, axis=1),
            *[np.add.reduceat(values, starts) for values in terms],
        ]
    )


def _aggregate_responses(received: pa.Table) -> pa.Table:
    """Return one block's rows with their totals. A block receives at most one response per token."""
    manifest = pa.ipc.open_stream(received["note"].drop_null()[0].as_py()).read_all()
    totals = np.zeros((4, len(manifest)), np.int64)
    sums = parcels.unpack(*received["parcel"].to_pylist())
    for total, values in zip(totals, sums[3:]):
        np.add.at(total, sums[0], values)
    return pa.table(
        [manifest["carried"], *totals], ["carried", "tokens", "known", "logs", "cost"]
    )
