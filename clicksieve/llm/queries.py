"""Queries that apply each operator to a full table in a data directory, as functions of ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html). Large results are reported as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.llm import (
    bpe,
    embedding_dedup,
    html_extraction,
    language,
    packing,
    pii,
    sharding,
    simhash,
)
from clicksieve.llm.batches import spread
from clicksieve.llm.quality import QualityModel, fit_quality_model
from clicksieve.llm.text_features import text_features
from clicksieve.llm.top_k import top_k
from clicksieve.plans.workspace import materialize
from clicksieve.sources.tables import read_table

MIN_QUALITY = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    return _in_fold(0, 5)


def is_language_holdout() -> Column:
    return _in_fold(1, 3)


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame
) -> tuple[QualityModel, DataFrame]:
    """Train with good-quality documents as positives and a 20% holdout. Return the model and all document features."""
    positives = (
        labels.filter(F.col("quality") == 1)
        .select("doc_id", F.lit(True).alias("trusted"))
        .distinct()
    )
    features = spread(docs).select("doc_id", text_features("text").alias("features"))
    features = materialize(features.join(positives, "doc_id", "left"))
    train_df = features.filter(~is_quality_holdout()).withColumns(
        {"id": F.col("doc_id"), "unlabelled": F.lit(True)}
    )
    return fit_quality_model(train_df), features


def pack_stored_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces. ``docs`` must be read directly from files."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    sequences = packing.pack(
        spread(docs, "doc_id", "text"),
        tokenizer_path,
        max_tokens=2048,
        in_fixed_order=True,
    )
    return packing.explode_pieces(sequences).withColumn("ids_crc32", F.crc32("tokens"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95, duplicate group and representative flag."""
    return embedding_dedup.near_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. ``held_out`` rows are excluded from training."""
    model, features = train_quality_classifier(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    scored = features.select(
        "doc_id",
        is_quality_holdout().alias("held_out"),
        model.score("features").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score. ``held_out`` rows are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    prediction = language.identify_language(
        "text", language.fit_language_model(docs.filter(~is_language_holdout()))
    )
    return (
        spread(docs)
        .select(
            "doc_id", is_language_holdout().alias("held_out"), prediction.alias("found")
        )
        .select(
            "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
        )
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    docs = spread(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("trip")
    ).select(
        "doc_id",
        F.size("trip.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th vector, with components quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, scale=256)


BEST_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM usable q JOIN usable v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    text = html_extraction.main_text("html", html_extraction.fit_extractor(pages))
    extracted = spread(pages).select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a digest of those spans, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    docs = spread(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", pii.find_spans("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint over 4-word shingles, in hex, and its near-duplicate group.

    Groups are connected components at Hamming distance <= 4, identified by their smallest document id.
    """
    docs = spread(read_table(spark, data_dir, "documents"))
    groups = simhash.near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=4, max_distance=4)
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, keeping identical texts adjacent.

    ``law`` is always ``bytes``. Adding a shard requires a full reassignment, so ``grown_shard`` is null.
    """
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.document_size("text").alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        sharding.grouped_key("text", "doc_id").alias("key"),
    )
    sharded = sharding.assign_shards(
        materialize(entries), F.col("key"), F.col("size"), n_shards=40
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences and the checksum of its token ids."""
    pieces = pack_stored_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
