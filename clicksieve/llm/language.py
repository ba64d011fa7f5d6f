"""Language identification with a small byte-level convolutional neural network.

The network applies a byte embedding, convolutions of several widths over a fixed-length window, max
pooling and a softmax classifier (based on Kim, "Convolutional Neural Networks for Sentence
Classification", 2014). Each text is split into windows, and their predictions are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.batches import enumerate_members, to_byte_buffer, map_texts
from clicksieve.llm.training import Adam, bounded_sample, hash_to_unit_interval, softmax

UNDETERMINED = "und"

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOWS_PER_BATCH = 32

# Windows are padded with a byte that never occurs in UTF-8, and ASCII letters are lowercased.
_PADDING = 0xFF
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _windows(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return byte windows, padded beyond ``lengths``. Windows overlap so that filters cover every position."""
    span = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    rows = sliding_window_view(np.pad(data, (0, span)), span)[starts]
    short_indices = np.flatnonzero(lengths < span)
    rows[short_indices] = np.where(
        np.arange(span) < lengths[short_indices, None], rows[short_indices], _PADDING
    )
    return rows


@dataclass(frozen=True)
class LanguageModel:
    """The network's weights. All filters are stored in one matrix, with the narrower ones zero-padded."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        languages: tuple[str, ...],
        filters_per_width: int,
        rng: np.random.Generator,
    ) -> LanguageModel:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape).astype(np.float32)

        widths = np.repeat(FILTER_WIDTHS, filters_per_width)
        fan_in = _MAX_FILTER_WIDTH * EMBEDDING_SIZE
        filters = init_weights(fan_in, len(widths)) * (
            np.arange(fan_in)[:, None] < widths * EMBEDDING_SIZE
        )
        biases = np.zeros(len(widths), np.float32), np.zeros(len(languages), np.float32)
        return cls(
            languages,
            init_weights(256, EMBEDDING_SIZE),
            filters,
            biases[0],
            init_weights(*map(len, biases)),
            biases[1],
        )

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte n-grams, their embeddings and the filter activations for each position and window."""
        ngrams = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        embedded = (
            self.embedding[_LOWERCASE_TABLE]
            .take(ngrams, axis=0)
            .reshape(-1, len(self.filters))
        )
        return (
            ngrams,
            embedded,
            (embedded @ self.filters).reshape(WINDOW_BYTES, len(windows), -1),
        )

    def logits(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.zeros((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch] = self._convolve(windows[batch])[2].max(axis=0)
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as ``parameters``."""
        ngrams, embedded, activations = self._convolve(windows)
        max_positions = activations.argmax(axis=0)[None]
        hidden = np.maximum(
            np.take_along_axis(activations, max_positions, 0)[0] + self.filter_bias, 0
        )
        d_logits = softmax(hidden @ self.output + self.output_bias)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_hidden = d_logits @ self.output.T * (hidden > 0)

        # Max pooling propagates the gradient only to each filter's argmax position.
        max_indices = max_positions[0], np.arange(len(labels))[:, None]
        d_filters = np.einsum(
            "wft,wf->tf",
            embedded.reshape(WINDOW_BYTES, len(labels), -1)[max_indices],
            d_hidden,
        )
        d_inputs = (d_hidden[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        byte_ids = _LOWERCASE_TABLE[ngrams[max_indices]].ravel()
        d_embedding = np.column_stack(
            [np.bincount(byte_ids, column, 256) for column in d_inputs.T]
        )
        return [
            d_embedding,
            d_filters * (self.filters != 0),
            d_hidden.sum(0),
            hidden.T @ d_logits,
            d_logits.sum(0),
        ]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            data, offsets = to_byte_buffer(texts)
            text_indices, window_indices = enumerate_members(
                -(-np.diff(offsets) // WINDOW_BYTES) * has_letter
            )
            starts = offsets[text_indices] + window_indices * WINDOW_BYTES
            lengths = offsets[text_indices + 1] - starts
            weights = np.minimum(lengths, WINDOW_BYTES) / np.diff(offsets)[text_indices]
            weighted_probs = (
                softmax(self.logits(_windows(data, starts, lengths))) * weights[:, None]
            )
            probs = np.add.reduceat(weighted_probs, np.flatnonzero(window_indices == 0))
            predictions[has_letter] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letter] = np.minimum(probs.max(axis=1), 1).round(5)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang", "score"]
        )


def _sample_excerpts(
    labelled: DataFrame, max_documents: int, excerpt_bytes: int
) -> pa.Table:
    """Sample distinct texts evenly across languages, taking an excerpt from each at a hash-derived offset."""
    non_empty = labelled.filter(F.octet_length("text") > 0)
    # Duplicate texts hash to the same sampling key, so count them once.
    counts = (
        non_empty.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect()
    )
    scale_by_lang = F.create_map(
        *(
            F.lit(value)
            for lang, count in counts
            for value in (lang, count * len(counts))
        )
    )
    text_bytes = F.col("text").cast("binary")
    start = F.floor(
        hash_to_unit_interval("lang", "text")
        * F.greatest(F.length(text_bytes) - excerpt_bytes + 1, F.lit(1))
    ).cast("int")
    sample_key = (
        hash_to_unit_interval("text")
        * scale_by_lang.cast("map<string, bigint>")[F.col("lang")]
    )
    excerpt = F.substring(text_bytes, start + 1, excerpt_bytes)
    excerpts = labelled.select("lang", excerpt.alias("excerpt"), sample_key.alias("at"))
    candidates = excerpts.filter(
        (F.length("excerpt") > 0) & (F.col("at") < max_documents)
    ).distinct()
    return bounded_sample(candidates, F.col("at"), max_documents).sort_by(
        [("lang", "ascending"), ("at", "ascending")]
    )


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 20_000,
    excerpt_bytes: int = 1024,
    filters_per_width: int = FILTERS_PER_WIDTH,
    steps: int = 600,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train on excerpts of ``excerpt_bytes`` from at most ``max_documents`` labelled documents.

    The sample is deduplicated and depends only on the texts, so training is deterministic. Each step
    samples languages uniformly, and about half the windows are truncated to simulate short texts.
    Rows with no language or text are skipped. If no rows remain, the model has no languages.
    """
    labelled = docs.select(
        F.col(text_column).alias("text"), F.col(lang_column).alias("lang")
    ).dropna(subset="lang")
    sample = _sample_excerpts(labelled, max_documents, excerpt_bytes)
    languages, first_indices, counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    rng = np.random.default_rng(0)
    model = LanguageModel.untrained(tuple(languages), filters_per_width, rng)
    if len(languages) < 2:
        return model

    data, offsets = to_byte_buffer(sample["excerpt"].combine_chunks())
    labels = rng.integers(len(languages), size=steps * 2 * _WINDOWS_PER_BATCH)
    excerpt_indices = first_indices[labels] + rng.integers(counts[labels])
    sizes = np.diff(offsets)[excerpt_indices]
    lengths = np.minimum(
        sizes,
        np.exp(rng.uniform(np.log(8), np.log(2 * WINDOW_BYTES), len(labels))).astype(
            int
        ),
    )
    windows = _windows(
        data, offsets[excerpt_indices] + rng.integers(sizes - lengths + 1), lengths
    )
    optimiser = Adam(model.parameters(), 0.02, steps)
    for batch in np.split(np.arange(len(labels)), steps):
        optimiser.step(model.gradients(windows[batch], labels[batch]))
    return model


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the predicted ``lang`` and its ``score``, the mean probability over all bytes of the text.

    Null texts and texts with no letters return ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. The prediction depends only on the text.
    """
    return map_texts(text, model.predict, "lang string, score double")
