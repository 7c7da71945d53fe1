"""A trigram model shard, stored as an Elias-Fano trie (Pibiri and Venturini, 2017) in a memory-mapped file.

Trigrams are stored in reverse order: a word followed by its two predecessors. Each level holds monotone pointers
from parents to children, the children's word ids, and a quantised log-probability for each child.

Probabilities are interpolated. Given counts ``c``, the probability of ``w`` after ``u v`` is::

    P(w)       = (c(w) + 1) / (tokens + distinct tokens + 1)
    P(w | v)   = (c(v w)   + a(v) P(w))     / (c(v)   + a(v))
    P(w | u v) = (c(u v w) + b(v) P(w | v)) / (c(u v) + b(v))

The weights ``a`` and ``b`` grow with ``c(v)``, as does the number of distinct words following ``v``. A node's value
includes the back-off weights for the next word and excludes those already applied at the previous word
(Heafield, Koehn and Lavie, 2012). Each token therefore needs one lookup in one shard, and a text's values sum to its
log-probability.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from wayline.llm.blocks import lengths_to_offsets
from wayline.llm.elias_fano import EliasFano, PackedInts, open_sequence
from wayline.llm.ngram_lexicon import BOUNDARY, RARE, Lexicon
from wayline.llm.parcels import fast_argsort

# Costs are integers with this many steps per log10 unit, so the rounding error is at most 1/128 per token.
QUANTISATION_STEPS = 64
_LOOKUPS_IN_CACHE = 16_000

Sections = dict[str, np.ndarray]


@dataclass(frozen=True)
class SmoothingWeights:
    """Interpolation weights. ``strength`` is the minimum pseudo-count given to the lower-order model."""

    strength: float

    def pair_weight(self, count: np.ndarray) -> np.ndarray:
        """Return the bigram smoothing weight ``a(v)``, given the count of ``v``."""
        root = np.sqrt(count + 1.0)
        return self.strength * root * np.sqrt(root)

    def triple_weight(self, count: np.ndarray) -> np.ndarray:
        """Return the trigram smoothing weight ``b(v)``, given the count of ``v``."""
        return self.strength * np.sqrt(count + 1.0)

    def back_off(
        self,
        words: np.ndarray,
        word_counts: np.ndarray,
        bigram_counts: np.ndarray | int,
    ) -> np.ndarray:
        """Return the unigram back-off weight for bigram contexts ending in ``words``.

        A boundary token carries the weight for the start of its text, whose context of two boundary tokens occurs
        once per training text.
        """
        bigram_counts = np.where(words == BOUNDARY, word_counts, bigram_counts)
        a = self.pair_weight(word_counts)
        b = self.triple_weight(word_counts)
        return a / (word_counts + a) * b / (bigram_counts + b)


class TrieLevel:
    """One level of the trie, with nodes sorted by parent and word id.

    Each word id is offset by the last value of the preceding sibling group, which makes the sequence monotone.
    """

    def __init__(self, sections: Sections, name: str, lookups: int) -> None:
        self._pointers = open_sequence(sections[f"{name}_pointers"], lookups)
        self._numbers = open_sequence(sections[f"{name}_numbers"], lookups)
        self.costs = PackedInts(sections[f"{name}_costs"])

    @staticmethod
    def encode(
        name: str,
        num_parents: int,
        parents: np.ndarray,
        word_ids: np.ndarray,
        probs: np.ndarray,
    ) -> Sections:
        """Encode a level as file sections. Nodes must be sorted by parent and word id."""
        pointers = lengths_to_offsets(np.bincount(parents, minlength=num_parents))
        is_last_sibling = np.diff(parents, append=num_parents) > 0
        bases = lengths_to_offsets((word_ids + 1) * is_last_sibling)[:-1]
        return {
            f"{name}_pointers": EliasFano.encode(pointers),
            f"{name}_numbers": EliasFano.encode(
                np.concatenate([[0], bases + word_ids + 1])
            ),
            f"{name}_costs": PackedInts.encode(quantise(probs)),
        }

    def find(
        self, parents: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the (parent, word id) queries that match, and their child nodes.

        Consecutive duplicates are looked up only once.
        """
        is_new_parent = np.diff(parents, prepend=-1) != 0
        is_new_query = is_new_parent | (np.diff(word_ids, prepend=-1) != 0)
        distinct_parents = parents[np.flatnonzero(is_new_parent)]
        query_indices = np.flatnonzero(is_new_query)
        bases = self._numbers[self._pointers[distinct_parents]]
        stops = self._pointers[distinct_parents + 1]
        parent_indices = is_new_parent[query_indices].cumsum() - 1
        positions, is_match = self._numbers.successor(
            bases[parent_indices] + word_ids[query_indices] + 1
        )
        children = (positions * (is_match & (positions <= stops[parent_indices])) - 1)[
            is_new_query.cumsum() - 1
        ]
        match_indices = np.flatnonzero(children >= 0)
        return match_indices, children[match_indices]


class Trie:
    """Reader for one shard. Frequent words use their lexicon ids, followed by the shard's rare words in key order.

    The expected number of ``lookups`` determines whether sequences are read in place. It does not affect results.
    """

    def __init__(
        self,
        sections: Sections,
        lexicon: Lexicon,
        smoothing: SmoothingWeights,
        lookups: int = 0,
    ) -> None:
        self._rare_keys = open_sequence(sections["rare_keys"], lookups)
        self._rare_counts = PackedInts(sections["rare_counts"])
        self._pairs = TrieLevel(sections, "pair", lookups)
        self._triples = TrieLevel(sections, "triple", lookups)
        self._lexicon = lexicon
        self._smoothing = smoothing

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return a (2, n) array of word costs and training counts, given keys of each word and its two predecessors.

        Lookups run in trie order so that consecutive ones read the same pages.
        """
        word, prev_word = np.minimum(keys[:2], 2**20 - 1)
        order = fast_argsort(word << 20 | prev_word)
        result = np.empty((2, keys.shape[1]), np.int64)
        for start in range(0, len(order), _LOOKUPS_IN_CACHE):
            batch_indices = order[start : start + _LOOKUPS_IN_CACHE]
            result[0, batch_indices], result[1, batch_indices] = self._descend(
                keys.take(batch_indices, axis=1)
            )
        return result

    def _descend(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_frequent = len(self._lexicon.counts)
        word_ids = keys.copy()
        is_rare = keys >= RARE
        rare_indices, is_known = self._rare_keys.successor(keys[is_rare] - RARE)
        word_ids[is_rare] = num_frequent + np.where(
            is_known, rare_indices, len(self._rare_keys)
        )
        word, prev_word, prev2_word = word_ids
        counts = self._lexicon.frequent_counts(keys[0])
        counts[is_rare[0]] = self._rare_counts[word[is_rare[0]] - num_frequent]

        costs = quantise(
            self._lexicon.chance(counts) * self._smoothing.back_off(word, counts, 0)
        )
        bigram_matches, bigram_nodes = self._pairs.find(word, prev_word)
        costs[bigram_matches] = self._pairs.costs[bigram_nodes]
        trigram_matches, trigram_nodes = self._triples.find(
            bigram_nodes, prev2_word[bigram_matches]
        )
        costs[bigram_matches[trigram_matches]] = self._triples.costs[trigram_nodes]
        return costs, counts


def quantise(probs: np.ndarray) -> np.ndarray:
    """Convert probabilities to integer costs: negative log10, scaled by ``QUANTISATION_STEPS`` and rounded."""
    return np.rint(-QUANTISATION_STEPS * np.log10(probs)).astype(np.int64)


def build(
    trigrams: np.ndarray,
    rare_contexts: np.ndarray,
    hot_bigrams: np.ndarray,
    lexicon: Lexicon,
    smoothing: SmoothingWeights,
) -> Sections:
    """Build the sections of a shard's trie file.

    ``trigrams`` has rows for the keys of each word and its two predecessors, and for counts; duplicates are allowed.
    ``rare_contexts`` holds the keys and corpus counts of rare middle words. ``hot_bigrams`` holds the words,
    previous words and corpus counts of bigrams whose trigrams are spread across all shards.
    """
    num_frequent = len(lexicon.counts)
    word_ids = trigrams[:3].copy()
    trigram_counts = trigrams[3]
    is_rare = word_ids >= RARE
    rare_keys, rare_indices = np.unique(word_ids[is_rare], return_inverse=True)
    word_ids[is_rare] = num_frequent + rare_indices
    # Reserve the last id for words outside this shard's vocabulary.
    vocab_size = num_frequent + len(rare_keys) + 1
    counts = np.bincount(word_ids[0], trigram_counts, vocab_size).astype(np.int64)
    counts[:num_frequent] = lexicon.counts
    counts[num_frequent + np.searchsorted(rare_keys, rare_contexts[0])] = rare_contexts[
        1
    ]

    packed_bigrams = np.concatenate(
        [
            word_ids[0] * vocab_size + word_ids[1],
            hot_bigrams[0] * vocab_size + hot_bigrams[1],
        ]
    )
    bigram_keys, bigram_indices = _unique_with_inverse(packed_bigrams)
    bigram_counts = np.bincount(
        bigram_indices[: len(trigram_counts)], trigram_counts, len(bigram_keys)
    )
    bigram_counts[bigram_indices[len(trigram_counts) :]] = hot_bigrams[2]
    trigram_keys, trigram_indices = _unique_with_inverse(
        bigram_indices[: len(trigram_counts)] * vocab_size + word_ids[2]
    )
    (word, prev_word), (parent, prev2_word) = np.divmod(
        bigram_keys, vocab_size
    ), np.divmod(trigram_keys, vocab_size)

    word_counts = counts[word]
    prev_counts = counts[prev_word]
    a = smoothing.pair_weight(prev_counts)
    b = smoothing.triple_weight(prev_counts)
    back_off = smoothing.back_off(word, word_counts, bigram_counts)
    bigram_probs = (lexicon.chance(word_counts) + bigram_counts / a) * back_off
    prob_per_count = (prev_counts + a) / (a * b) * back_off
    trigram_probs = (
        bigram_probs[parent]
        + np.bincount(trigram_indices, trigram_counts) * prob_per_count[parent]
    )
    return {
        "rare_keys": EliasFano.encode(rare_keys - RARE),
        "rare_counts": PackedInts.encode(counts[num_frequent:]),
        **TrieLevel.encode("pair", vocab_size, word, prev_word, bigram_probs),
        **TrieLevel.encode(
            "triple", len(bigram_keys), parent, prev2_word, trigram_probs
        ),
    }


def write_sections(sections: Sections, uri: str) -> None:
    """Write the sections as an uncompressed single-row Arrow file, moving it into place only once complete."""
    row = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in sections.items()
    }
    batch, (file_system, path) = pa.record_batch(row), _resolve_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    file_system.move(temp_path, path)


def memory_map_sections(uri: str) -> Sections:
    """Return the sections as views of a memory-mapped file. A remote file is read into memory instead."""
    file_system, path = _resolve_uri(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    order = fast_argsort(values)
    inverse = np.empty_like(values)
    sorted_values = values[order]
    is_new = np.diff(sorted_values, prepend=-1) != 0
    inverse[order] = is_new.cumsum() - 1
    return sorted_values.compress(is_new), inverse


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Hadoop leaves paths unescaped and uses ``s3a`` for S3."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))
