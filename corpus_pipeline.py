"""Build training sequences from raw documents: quality and language filters, deduplication, PII masking and packing.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from clicksieve.llm import stages
from clicksieve.plans.workspace import create_scratch_folder, scratch_scope
from clicksieve.session import build_session
from clicksieve.sinks.parquet import write_parquet
from clicksieve.sources.tables import read_table

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("language_id", stages.keep_known_languages),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("pii", stages.mask_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back by the next stage.
    The stage's scratch data and the previous stage's output are then deleted.
    """
    staging_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    previous_name = None
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_parquet(stage(spark, docs, sf_dir), staging_dir / name)
        if previous_name:
            staging_dir.remove(previous_name)
        previous_name = name
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
