"""Encoding that matches the tokenizers library, several times faster for lowercasing BPE with end-of-word suffixes.

These tokenizers never merge across whitespace, so each distinct word is encoded only once. Simple
words, for which normalization is just lowercasing, use a vectorized merge. All other words, and
all texts for other tokenizer types, fall back to the library.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from clicksieve.llm.batches import to_byte_buffer, concat_lists
from clicksieve.llm.bpe import Merges, get_byte_token_ids

# The word pattern, normalizers and pre-tokenizers that a tokenizer file must specify to use the fast path.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Short words in Latin, lowercase Greek, Cyrillic, kana, Han and Hangul, with punctuation but no combining marks.
SIMPLE_WORD_PATTERN = r"^[!-~¡-˿ά-ώЀ-҂‐-‧ぁ-ゖァ-ヿ一-鿕가-힣]{1,40}$"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_STRINGS_PER_CALL = 1024


def merge_words(
    merges: Merges, tokens: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Apply BPE merges to a batch of short words and return their token ids.

    Each iteration merges the best-ranked pair in each of the longest words, which are then batched
    with the words that are one token shorter.
    """
    lengths = np.diff(offsets)
    max_length = lengths.max(initial=1)
    word_idx = np.zeros(0, np.int64)
    rows = np.zeros((0, max_length), np.int32)
    ranks = np.zeros((0, max_length), np.uint32)
    finished_words, finished_ids = [], []
    for length in range(max_length, 0, -1):
        new_word_idx = np.flatnonzero(lengths == length)
        new_rows = tokens[offsets[new_word_idx, None] + np.arange(length)]
        # Each rank is for the pair starting at that position. Cast to unsigned, -1 ("no merge") ranks last.
        new_ranks = np.full(new_rows.shape, -1)
        new_ranks[:, :-1].flat = merges.ranks(
            new_rows[:, :-1].ravel(), new_rows[:, 1:].ravel()
        )
        word_idx = np.concatenate([word_idx, new_word_idx])
        rows = np.concatenate([rows, new_rows])
        ranks = np.concatenate([ranks, new_ranks.astype(np.uint32)])

        merge_pos = ranks.argmin(axis=1)
        can_merge = ranks[np.arange(len(merge_pos)), merge_pos] < len(merges.result)
        finished_words.append(word_idx[~can_merge])
        finished_ids.append(
            pa.FixedSizeListArray.from_arrays(rows[~can_merge].ravel(), length).cast(
                _TOKEN_IDS_TYPE
            )
        )
        if length == 1:
            break
        word_idx, merge_pos, merged_ids = (
            word_idx[can_merge],
            merge_pos[can_merge],
            merges.result[ranks[can_merge, merge_pos[can_merge]]],
        )
        keep_mask = np.repeat(can_merge, length).reshape(-1, length)
        keep_mask[can_merge, merge_pos] = False
        rows = rows[keep_mask].reshape(-1, length - 1)
        ranks = ranks[keep_mask].reshape(-1, length - 1)
        rows[np.arange(len(merge_pos)), merge_pos] = merged_ids
        for pair_pos in (merge_pos - 1, merge_pos):
            changed_rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < length - 2))
            flat_idx = changed_rows * (length - 1) + pair_pos[changed_rows]
            ranks.put(
                flat_idx,
                merges.ranks(rows.take(flat_idx), rows.take(flat_idx + 1)).astype(
                    np.uint32
                ),
            )
    return pa.concat_arrays(finished_ids).take(
        np.argsort(np.concatenate(finished_words))
    )


class Encoder:
    """Encoder loaded from a ``tokenizers`` JSON file. It can be serialized to tasks and adds no special tokens."""

    def __init__(self, path: str):
        self._json = Path(path).read_text(encoding="utf-8")
        self._tokenizer: Tokenizer | None = None
        spec = json.loads(self._json)
        model = spec["model"]
        self._specials = [token["content"] for token in spec["added_tokens"]]
        self._works_by_word = (
            (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and model.get("end_of_word_suffix")
            and not any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            and not any(
                token["normalized"] or regex.search(r"\s", token["content"])
                for token in spec["added_tokens"]
            )
        )
        if self._works_by_word:
            self._merges = Merges.of(model)
            self._inner_ids = get_byte_token_ids(model)
            self._last_ids = get_byte_token_ids(model, model["end_of_word_suffix"])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._works_by_word:
            return self._by_library(texts)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        needs_fallback = ~np.asarray(
            pc.match_substring_regex(words.dictionary, SIMPLE_WORD_PATTERN)
        )
        for special_token in self._specials:
            needs_fallback |= np.asarray(
                pc.match_substring(words.dictionary, special_token)
            )
        simple_words = words.dictionary.filter(~needs_fallback)
        fallback_words = words.dictionary.filter(needs_fallback)
        ids = pa.concat_arrays(
            [self._in_arrays(simple_words), self._by_library(fallback_words)]
        )
        positions = (
            np.where(
                needs_fallback,
                (~needs_fallback).sum() + needs_fallback.cumsum(),
                (~needs_fallback).cumsum(),
            )
            - 1
        )
        return concat_lists(
            ids.take(positions[words.indices]), word_lists.offsets.to_numpy()
        )

    def _in_arrays(self, words: pa.Array) -> pa.ListArray:
        text = " ".join(words.to_numpy(zero_copy_only=False)).lower()
        pretokens = pa.array(regex.findall(WORD_PATTERN, text), pa.string())
        # Pre-tokens cover every non-space byte, so a word's byte offset without spaces locates its first pre-token.
        space_offsets = np.flatnonzero(
            np.frombuffer(text.encode(), np.uint8) == ord(" ")
        )
        word_starts = np.searchsorted(
            to_byte_buffer(pretokens)[1], space_offsets - np.arange(len(space_offsets))
        )
        pretokens = pretokens.dictionary_encode()
        data, offsets = to_byte_buffer(pretokens.dictionary)
        tokens = self._inner_ids[data]
        tokens[offsets[1:] - 1] = self._last_ids[data[offsets[1:] - 1]]
        ids = merge_words(self._merges, tokens, offsets).take(pretokens.indices)
        return concat_lists(
            ids, np.concatenate([[0], word_starts, [len(pretokens)]])[: len(words) + 1]
        )

    def _by_library(self, strings: pa.Array) -> pa.ListArray:
        ids = [pa.array([], _TOKEN_IDS_TYPE)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings.slice(start, _STRINGS_PER_CALL).to_pylist()
            encodings = self._library().encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(ids)

    def _library(self) -> Tokenizer:
        """Return the library tokenizer, loading it lazily on first use."""
        if self._tokenizer is None:
            # Spark allocates one core per task, so the library must not start a thread for every core on the machine.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._json)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer
