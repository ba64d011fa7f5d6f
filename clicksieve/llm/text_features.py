"""Text feature extraction: byte class ratios, word and repetition statistics, and a hashed bag of words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from clicksieve.llm.batches import to_byte_buffer, map_texts

# Non-ASCII bytes are classified as lowercase letters, and unlisted bytes as symbols.
_BYTE_CLASSES = {
    "symbol": b"",
    "lower": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "stop": b".,;:",
    "exclamation": b"!?",
    "quote": b"'\"()-",
    "space": b" \t\r\x0b\x0c",
    "newline": b"\n",
}
_WORD_MEASURES = (
    "word_length",
    "word_length_spread",
    "short_words",
    "distinct_words",
    "repeated_pairs",
    "stutter",
)

# Feature vector layout: these statistics, followed by the word hash buckets.
MEASURES = (*_BYTE_CLASSES, *_WORD_MEASURES)
WORD_BUCKETS = 128
N_FEATURES = len(MEASURES) + WORD_BUCKETS


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for byte classes and byte bigram hash codes. A word's hash is the sum of its codes."""
    classes = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        classes[list(members)] = class_id
    codes = np.random.PCG64(0).random_raw(256 * 256).astype(np.uint32).reshape(256, 256)
    is_space = classes >= MEASURES.index("space")
    codes[is_space] = codes[ord(" ")]
    codes[:, is_space] = 0
    return classes, codes.ravel()


_CLASS_OF_BYTE, _PAIR_CODES = _byte_tables()


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Compute one feature row per text. Proportions are square-root transformed to stabilize their variance."""
    n_texts = len(texts)
    terminated_texts = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )
    data, offsets = to_byte_buffer(terminated_texts)
    classes = _CLASS_OF_BYTE[data]
    class_counts = [
        np.add.reduceat(classes == n, offsets[:-1], dtype=np.int32)
        for n in range(len(_BYTE_CLASSES))
    ]

    word_boundaries = np.flatnonzero(
        np.diff(classes < MEASURES.index("space"), prepend=False)
    )
    starts = word_boundaries[::2]
    lengths = word_boundaries[1::2] - word_boundaries[::2]
    byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
    hashes = np.add.reduceat(_PAIR_CODES[byte_pairs], starts, dtype=np.uint32)
    n_words = np.diff(np.searchsorted(starts, offsets))
    text_idx = np.repeat(np.arange(n_texts), n_words)
    inv_word_count = 1 / np.maximum(n_words, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, n_texts) * inv_word_count

    def duplicate_ratio(codes: np.ndarray) -> np.ndarray:
        return mean_per_text(np.diff(np.sort(text_idx << 32 | codes), prepend=-1) == 0)

    prev_hashes = np.roll(hashes, 1) * (np.diff(text_idx, prepend=-1) == 0)
    mean_word_length = mean_per_text(lengths)
    stats = [
        *np.sqrt(class_counts / np.diff(offsets)),
        np.log1p(mean_word_length) / 4,
        np.log1p(np.maximum(mean_per_text(lengths**2) - mean_word_length**2, 0)) / 8,
        np.sqrt(mean_per_text(lengths <= 3)),
        np.log1p(n_words * (1 - duplicate_ratio(hashes)))
        / np.log1p(1 / inv_word_count),
        duplicate_ratio(prev_hashes * np.uint32(0x9E3779B1) + hashes),
        np.sqrt(mean_per_text(prev_hashes == hashes)),
    ]
    bucket_counts = np.bincount(
        text_idx * WORD_BUCKETS + hashes % WORD_BUCKETS,
        minlength=n_texts * WORD_BUCKETS,
    )
    return np.column_stack(
        [*stats, np.sqrt(bucket_counts.reshape(n_texts, -1) * inv_word_count[:, None])]
    ).astype(np.float32)


def text_features(text: Column | str) -> Column:
    """Return the feature vector of the full text as an array column. Nulls are treated as empty strings."""

    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * N_FEATURES, feature_matrix(texts).ravel()
        )

    return map_texts(text, compute_features, "array<float>")
