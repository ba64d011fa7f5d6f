"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

The packer counts its open windows by fill level and places each document so as to minimise the sum
of the squared counts (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006).
This keeps gaps of all sizes available, so most documents soon find an exact fit.
Each task packs its own partition as a stream, so neither texts nor tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicksieve.llm.batches import MEGABYTE, text_batch_slices
from clicksieve.llm.expressions import sanitize_text
from clicksieve.llm.word_bpe import Encoder

# Tokens are stored as little-endian unsigned 32-bit integers.
TOKEN_TYPE = np.dtype("<u4")

# A task flushes all open windows when it reaches this limit (32 MB at the default sequence length).
MAX_OPEN_WINDOWS = 4096

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES = f"array<struct<{', '.join(f'{name} bigint' for name in _PIECE_FIELDS)}>>"
_PORTION_BYTES = 8 * MEGABYTE
_BATCH_SIZE = 1024


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer that accepts one piece at a time and returns windows (lists of pieces) as they close."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._start_afresh()

    def _start_afresh(self) -> None:
        self.n_open = 0
        self.level_counts = np.zeros(self.capacity + 1, np.int64)
        self._windows: list[list[list[Piece]]] = [[] for _ in range(self.capacity)]

    def best_level(self, size: int) -> int:
        """Return the best fill level for ``size`` tokens, or 0 for a new window. Ties go to the highest level."""
        source_counts = self.level_counts[: self.capacity + 1 - size]
        cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * self.level_counts[size:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[list[Piece]]:
        level = self.best_level(len(piece.ids))
        window = self._windows[level].pop() if level else []
        if level:
            self.level_counts[level] -= 1
            self.n_open -= 1
        level += len(piece.ids)
        if level == self.capacity:
            return [[*window, piece]]
        # Copy the ids of a buffered piece, since a view would keep the whole document in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        self._windows[level].append(window)
        self.level_counts[level] += 1
        self.n_open += 1
        return []

    def close_all(self, fill_gaps: bool) -> Iterator[list[Piece]]:
        """Flush all open windows. With ``fill_gaps``, split the least full windows to fill the others."""
        pending = [
            (level, window)
            for level, windows in enumerate(self._windows)
            for window in windows
        ]
        self._start_afresh()
        donor_pieces: list[Piece] = []
        while pending:
            level, window = pending.pop()
            while fill_gaps and level < self.capacity and (donor_pieces or pending):
                donor_pieces = donor_pieces or pending.pop(0)[1]
                head, tail = donor_pieces.pop().cut(self.capacity - level)
                window.append(head)
                level += len(head.ids)
                if len(tail.ids):
                    donor_pieces.append(tail)
            yield window
        if donor_pieces:
            yield donor_pieces


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    eos_id: int = 1,
    pad_id: int = 0,
    fill_gaps: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    in_fixed_order: bool = False,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, binary ``tokens`` and ordered ``pieces``.

    Each document is tokenized and terminated with ``eos_id``. Documents longer than ``max_tokens`` are
    split into full sequences and the remainder is packed. With ``fill_gaps``, the windows still open at
    the end of a task are filled by splitting the least full ones; otherwise shorter documents are never
    split. ``tokens`` is padded to ``max_tokens`` unless ``n_tokens`` is a power of two. ``tokenizer_path``
    is a JSON file in the ``tokenizers`` library format and only needs to exist on the driver.

    A retried task must produce the same sequences, since its earlier output may be partly consumed. Each
    partition is therefore sorted unless ``in_fixed_order`` marks its order as deterministic, as for file scans.

    Null or empty text encodes to ``eos_id`` alone. Duplicate rows are each packed, and null ids are
    preserved. Other columns are ignored, and empty input produces no sequences.
    """
    encoder = Encoder(tokenizer_path)
    eos = np.array([eos_id], np.int32)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for batch_slice in text_batch_slices(texts, _PORTION_BYTES):
                for doc_id, token_ids in zip(
                    doc_ids[batch_slice].to_pylist(), encoder.encode(texts[batch_slice])
                ):
                    ids = np.concatenate([token_ids.values.to_numpy(), eos])
                    for start in range(0, len(ids), max_tokens):
                        yield Piece(
                            doc_id, start, len(ids), ids[start : start + max_tokens]
                        )

    def iter_window_batches(pieces: Iterator[Piece]) -> Iterator[list[list[Piece]]]:
        packer = SumOfSquaresPacker(max_tokens)
        closed = []
        for piece in pieces:
            closed += packer.place(piece)
            if packer.n_open >= MAX_OPEN_WINDOWS:
                closed += packer.close_all(fill_gaps)
            if len(closed) >= _BATCH_SIZE:
                yield closed
                closed = []
        yield [*closed, *packer.close_all(fill_gaps)]

    def build_row(window: list[Piece], sequence_id: int) -> dict:
        tokens = np.full(max_tokens, pad_id, TOKEN_TYPE)
        pieces = []
        n_tokens = 0
        for doc_id, start, doc_tokens, ids in window:
            tokens[n_tokens : n_tokens + len(ids)] = ids
            pieces.append((doc_id, start, len(ids), doc_tokens, n_tokens))
            n_tokens += len(ids)
        tokens = tokens[:n_tokens] if n_tokens.bit_count() == 1 else tokens
        return {
            "sequence_id": sequence_id,
            "n_tokens": n_tokens,
            "tokens": tokens.tobytes(),
            "pieces": pieces,
        }

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_type = pa.list_(
            pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])
        )
        schema = pa.schema(
            {
                "sequence_id": pa.int64(),
                "n_tokens": pa.int64(),
                "tokens": pa.binary(),
                "pieces": pieces_type,
            }
        )
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for windows in iter_window_batches(tokenize_and_split(batches)):
            yield pa.RecordBatch.from_pylist(
                list(map(build_row, windows, sequence_ids)), schema
            )

    input_df = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    if not in_fixed_order:
        input_df = input_df.sortWithinPartitions(F.asc_nulls_last("id"), "text")
    return input_df.mapInArrow(
        pack_partition,
        f"sequence_id bigint, n_tokens bigint, tokens binary, pieces {_PIECES}",
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``start`` in the document, ``offset`` in the sequence and ``tokens``."""
    token_bytes = TOKEN_TYPE.itemsize

    def with_tokens(piece):
        tokens = F.substring(
            "tokens",
            (token_bytes * piece.offset + 1).cast("int"),
            (token_bytes * piece.length).cast("int"),
        )
        return piece.withField("tokens", tokens)

    return sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_tokens))
    ).select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"
    )
