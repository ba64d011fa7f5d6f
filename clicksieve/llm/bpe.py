"""Byte-level BPE, vectorized over a partition's text with an inverted index of token pairs.

The positions of all mergeable adjacent pairs are indexed by merge rank. Merges are applied in
ascending rank order, each to all its positions in one vectorized step, and the newly formed
pairs are added to the index. Words are deduplicated before merging.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from clicksieve.llm.batches import (
    MEGABYTE,
    from_byte_buffer,
    to_byte_buffer,
    concat_lists,
    map_texts,
    sizes_to_offsets,
)

# Pre-tokenization pattern of a byte-level tokenizer. Merges never cross word boundaries.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Matches any character outside the stable ranges of Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul.
# Whether such a character counts as a letter can depend on the regex engine's Unicode version.
_UNSTABLE_CHAR_PATTERN = "[^\\x00-\u036f\u0386-\u052f\u2000-\u2064\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff5e]"

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3"

# Partitions are encoded in batches of this size to bound memory usage per task.
ENCODE_BATCH_BYTES = 12 * MEGABYTE

_NONE = -1


def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | {
        256 + i: byte for i, byte in enumerate(non_printable)
    }


def get_byte_token_ids(model: dict, suffix: str = "") -> np.ndarray:
    """Return the token id of each byte, with ``suffix`` appended, from a tokenizer file's ``model`` section."""
    char_to_byte = _build_char_to_byte_map()
    return np.array(
        [
            model["vocab"][chr(code) + suffix]
            for code in sorted(char_to_byte, key=char_to_byte.get)
        ],
        np.int32,
    )


def _build_pre_tokenizer() -> Callable[[str], list[str]]:
    """Build a word splitter that uses the tokenizers library's regex engine, which is exact but slow."""
    split = Split(Regex(WORD_PATTERN), "isolated").pre_tokenize_str
    return lambda text: [word for word, _ in split(text)]


@dataclass(frozen=True)
class Merges:
    """BPE merge table: the ``left``, ``right`` and ``result`` token ids, indexed by rank."""

    left: np.ndarray
    right: np.ndarray
    result: np.ndarray
    pairs: pd.Index

    @classmethod
    def of(cls, model: dict) -> Merges:
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        left, right, result = np.array(
            [
                (vocab[first], vocab[second], vocab[first + second])
                for first, second in pairs
            ]
        ).T
        return cls(left, right, result, pd.Index(left << 32 | right))

    def build_on_earlier_ones(self) -> bool:
        """Check that no merge uses a token produced by a later one, so each rank is processed only once."""
        ranks = np.arange(len(self.result))
        rank_by_token = np.full(np.max([self.left, self.right, self.result]) + 1, _NONE)
        rank_by_token[self.result] = ranks
        return bool(
            (
                np.maximum(rank_by_token[self.left], rank_by_token[self.right]) < ranks
            ).all()
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if the pair has no merge."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)


class PairIndex:
    """Inverted index from merge rank to pair start positions, over words stored as linked lists of tokens.

    Deletion is lazy: stale positions stay in the index and are skipped when their rank is processed.
    """

    def __init__(self, merges: Merges, tokens: np.ndarray, offsets: np.ndarray):
        self._merges, self._borders = merges, offsets
        # Append a sentinel for links of -1 to point to.
        self._token = np.append(tokens, _NONE).astype(np.int32)
        positions = np.arange(len(tokens), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = _NONE
        self._occurrences: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(tokens), MEGABYTE):
            self._file(positions[start : start + MEGABYTE])

    def _file(self, positions: np.ndarray) -> None:
        ranks = self._merges.ranks(
            self._token[positions], self._token[self._next[positions]]
        )
        entries = np.sort((ranks << 32 | positions)[ranks >= 0])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = (
            [0, *(1 + (ranks[1:] != ranks[:-1]).nonzero()[0]).tolist()]
            if len(ranks)
            else []
        )
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._occurrences:
                self._occurrences[rank] = []
                heapq.heappush(self._active, rank)
            self._occurrences[rank].append(positions[start:stop])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in each run of identical tokens, keeping every other pair from the left."""
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self._next[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _apply(self, rank: int) -> None:
        left = self._merges.left[rank]
        right = self._merges.right[rank]
        result = self._merges.result[rank]
        positions = np.concatenate(self._occurrences.pop(rank))
        positions = positions[
            (self._token[positions] == left)
            & (self._token[self._next[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = self._next[positions]
        successors = self._next[positions] = self._next[right_positions]
        self._previous[successors[successors >= 0]] = positions[successors >= 0]
        self._token[right_positions] = self._token[positions] = _NONE
        predecessors = self._previous[positions]
        unmerged_predecessors = predecessors[self._token[predecessors] >= 0]
        self._token[positions] = result
        self._file(np.concatenate([unmerged_predecessors, positions[successors >= 0]]))

    def merged(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        remaining = np.flatnonzero(self._token >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, self._borders), self._token[remaining]
        )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer: the bytes of each token id, the merge table, and the special tokens."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a JSON file saved by the tokenizers library. The file is only needed on the submitting machine."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported = [
            spec["normalizer"],
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True),
            pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported) or not (merges := Merges.of(model)).build_on_earlier_ones():
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        char_to_byte = _build_char_to_byte_map()
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        tokens = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        tokens |= {token_id: token.encode() for token, token_id in special_ids.items()}
        tokens_by_id = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        return cls(tokens_by_id, get_byte_token_ids(model), merges, special_ids)

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each space guaranteed to start a word. Return the chunks and per-text offsets."""
        data, offsets = to_byte_buffer(texts)
        starts_word = np.ones(256, bool)
        starts_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self.special_ids),
            ]
        ] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        if not any(" " in token for token in self.special_ids):
            is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_word[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_buffer(data, boundaries), np.searchsorted(boundaries, offsets)

    def _words(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split chunks into special tokens and words. Return them with per-chunk offsets."""
        pre_tokenize = _build_pre_tokenizer()
        special_pattern = regex.compile(r"(\L<tokens>)", tokens=self.special_ids)
        chunks = chunks.cast(pa.large_string())
        words = list(
            map(
                regex.compile(WORD_PATTERN).findall,
                chunks.to_numpy(zero_copy_only=False),
            )
        )
        needs_slow_path = np.array(
            pc.match_substring_regex(chunks, _UNSTABLE_CHAR_PATTERN)
        )
        for token in self.special_ids:
            needs_slow_path |= np.asarray(pc.match_substring(chunks, token))
        for chunk_idx in np.flatnonzero(needs_slow_path):
            chunk = chunks[chunk_idx].as_py()
            parts = enumerate(
                special_pattern.split(chunk) if self.special_ids else [chunk]
            )
            words[chunk_idx] = [
                word
                for i, part in parts
                for word in ([part] if i % 2 else pre_tokenize(part))
            ]
        return pa.array(
            list(chain.from_iterable(words)), pa.large_string()
        ), sizes_to_offsets(list(map(len, words)))

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. A special token maps to its single reserved id."""
        data, offsets = to_byte_buffer(words)
        merged = PairIndex(self.merges, self.byte_ids[data], offsets).merged()
        special_idx = pc.index_in(words, pa.array(list(self.special_ids), words.type))
        if special_idx.null_count == len(words):
            return merged
        special_id_lists = pa.array(
            [[token_id] for token_id in self.special_ids.values()], merged.type
        )
        return pc.coalesce(special_id_lists.take(special_idx), merged)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, chunk_offsets = self._chunks(texts)
        chunks = chunks.dictionary_encode()
        words, word_offsets = self._words(chunks.dictionary)
        words = words.dictionary_encode()
        chunk_token_ids = concat_lists(
            self._merge(words.dictionary).take(words.indices), word_offsets
        )
        return concat_lists(chunk_token_ids.take(chunks.indices), chunk_offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        empty_id = len(self.tokens) - 1
        ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        data, offsets = to_byte_buffer(
            self.tokens.take(np.where((ids < 0) | (ids > empty_id), empty_id, ids))
        )
        texts = from_byte_buffer(
            data,
            offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, without truncation. Null or empty text produces an empty array.

    Special tokens that appear in the text map to their ids; none are added automatically. Encoding
    depends only on the text, so duplicate rows get identical ids and other columns have no effect.
    """
    return map_texts(text, vocabulary.encode, "array<int>", ENCODE_BATCH_BYTES)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return F.arrow_udf(decode_batch, "string")(ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode in a single Python UDF, returning a struct of token ``ids`` and ``decoded`` text."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    return map_texts(
        text, encode_and_decode, "ids array<int>, decoded string", ENCODE_BATCH_BYTES
    )
