"""Pipeline stages that turn raw documents into training sequences. Each takes ``(spark, docs, data_dir)``.

All stages except the last preserve the columns of ``docs``, including any extra ones, and return
empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.llm import language, pii, simhash
from clicksieve.llm.batches import spread
from clicksieve.llm.queries import (
    MIN_QUALITY,
    is_language_holdout,
    train_quality_classifier,
    pack_stored_documents,
)
from clicksieve.llm.text_features import text_features
from clicksieve.sources.tables import read_table

# Below 0.5 so that bilingual texts are kept.
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the quality classifier on ``docs`` and the ``labels`` table in ``data_dir``, then drop low-scoring rows.

    Null and blank texts are dropped. If there are no trusted documents, all other rows are kept.
    Duplicate rows are kept or dropped together.
    """
    model, _ = train_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    # Recomputing the features is cheaper than shuffling the texts to join them to the materialized features.
    return spread(docs).filter(model.score(text_features("text")) >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents in which one of the corpus's labelled languages makes up at least 40% of the text.

    Null texts and texts without letters are dropped. A null ``lang`` does not exclude a row, and if all
    labels are null, every text containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    model = language.fit_language_model(docs.filter(~is_language_holdout()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return spread(docs).filter(
        language.identify_language("text", model).score >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate with SimHash (4-word shingles, Hamming distance up to 4), keeping the smallest id per cluster.

    Null and empty texts form one cluster. Duplicate rows are reduced to one, but all rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(
        spread(docs), simhash.SimHashConfig(shingle_words=4, max_distance=4)
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>``, and update ``n_chars`` where the text changed.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    redacted_df = spread(docs).select(
        F.struct("*").alias("row"), pii.redact("text").alias("masked")
    )
    row, masked = F.col("row"), F.col("masked")
    n_chars = F.when(masked != row.text, F.length(masked)).otherwise(row.n_chars)
    return redacted_df.select(
        row.withField("text", masked).withField("n_chars", n_chars).alias("row")
    ).select("row.*")


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all stored rows into 2,048-token sequences, returning each segment with its position and ``tokens``.

    A null or empty text produces only the end-of-text token id.
    """
    return pack_stored_documents(docs, tokenizer_dir)
