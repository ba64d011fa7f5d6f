"""Near-duplicate detection with SimHash (Charikar, 2002), based on the Hamming distance between fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.llm.batches import MEGABYTE, map_texts
from clicksieve.llm.components import EDGE_SCHEMA, UnionFind, with_component_ids
from clicksieve.llm.gray_index import CHUNK_ROWS, search_index
from clicksieve.plans.skew import skew_join
from clicksieve.plans.workspace import materialize, materialize_and_count

_REST_OF_WORD = re.compile(rb"\S*")


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: ``shingle_words`` words per shingle, and a Hamming distance of at most ``max_distance``."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    chunk_rows: int = CHUNK_ROWS


def _shingles(text: bytes, shingle_size: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of word shingles for each chunk of roughly one megabyte of text."""
    words, n_words, start = [], 0, 0
    while start < len(text):
        stop = _REST_OF_WORD.match(text, start + MEGABYTE).end()
        chunk_words = text[start:stop].lower().split()
        words = words[max(0, len(words) - shingle_size + 1) :] + chunk_words
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_size))))
        n_words, start = n_words + len(chunk_words), stop
    if 0 < n_words < shingle_size:
        yield iter([b" ".join(words)])


def fingerprint(text: Column | str, config: SimHashConfig = SimHashConfig()) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting duplicates.
    Only A to Z are lowercased, and words are split on ASCII whitespace. A text shorter than the
    shingle size forms a single shingle. Nulls and texts without words return zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        votes = np.zeros((len(texts), 64), np.int64)
        for row_votes, text_bytes in zip(
            votes, texts.cast(pa.large_binary()).to_pylist()
        ):
            for shingles in _shingles(text_bytes, config.shingle_words):
                digests = b"".join(
                    map(xxhash.xxh64_digest, shingles, repeat(config.seed))
                )
                bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
                row_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
        return pa.array(np.packbits(votes > 0).view(">i8").astype(np.int64))

    return map_texts(text, compute_fingerprints, "bigint")


def near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are read once and never shuffled. Only distinct fingerprints are indexed, and each task emits
    a spanning forest of its matches, so the cost of a large duplicate cluster is linear in its row count.

    Null and empty texts have fingerprint zero, which is matched like any other. Duplicate rows are
    preserved. Rows with a null id are matched normally but never supply a component id. Other columns
    are ignored, and empty input produces empty output.
    """

    def build_spanning_forest(
        fingerprints: np.ndarray, matches: Iterator[tuple]
    ) -> pa.Table:
        forest = UnionFind(len(fingerprints))
        for left, right in matches:
            forest.link(left, right)
        return pa.table(forest.edges(fingerprints))

    hashed_df = materialize(
        docs.select(
            F.col(id_column).alias("id"), fingerprint(text_column, config).alias("node")
        )
    )
    nodes_df, n_nodes = materialize_and_count(
        hashed_df.groupBy("node").agg(F.min("id").alias("least_id"))
    )
    fingerprints_df = nodes_df.select(F.col("node").alias("fingerprint"))
    edges_df = search_index(
        fingerprints_df,
        n_nodes,
        config.max_distance,
        build_spanning_forest,
        EDGE_SCHEMA,
        config.chunk_rows,
    )
    return skew_join(
        hashed_df, with_component_ids(nodes_df, edges_df), ["node"]
    ).select(
        F.col("id").alias(id_column), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Only ids that are dropped or non-unique are joined to the documents. They are materialized first
    so that Spark knows their size: it broadcasts a small set and shuffles the texts only for a large one.

    Rows that share an id are evaluated on their own text and deduplicated by id and fingerprint.
    Rows with a null id cannot be identified within a cluster, so all of them are kept.
    """
    components_df = near_duplicates(docs, config, id_column, text_column).toDF(
        "id", "fingerprint", "component_id"
    )
    components_df = components_df.dropna(subset="id").withColumn(
        "is_first", F.col("id") == F.col("component_id")
    )
    id_stats_df = components_df.groupBy("id").agg(
        F.count("*").alias("rows"), F.bool_or("is_first").alias("is_first")
    )
    is_first = F.col("is_first")
    flagged_ids_df, n_shared_ids = materialize_and_count(
        id_stats_df.filter(~is_first | (F.col("rows") > 1)).drop("rows"), is_first
    )
    keyed_df = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    unflagged_df = skew_join(
        keyed_df, flagged_ids_df.select("id"), ["id"], "left_anti"
    ).select("row.*")
    if not n_shared_ids:
        return unflagged_df

    shared_id_df = skew_join(
        keyed_df, flagged_ids_df.filter(is_first).select("id"), ["id"], "left_semi"
    )
    text = F.col("row")[text_column]
    row_number = F.row_number().over(
        Window.partitionBy("id", "fingerprint").orderBy(F.xxhash64(text))
    )
    shared_id_df = shared_id_df.withColumn(
        "fingerprint", fingerprint(text, config)
    ).withColumn("repeat", row_number)
    deduped_df = shared_id_df.filter(F.col("repeat") == 1).join(
        components_df.filter(is_first), ["id", "fingerprint"], "left_semi"
    )
    return unflagged_df.union(deduped_df.select("row.*"))
