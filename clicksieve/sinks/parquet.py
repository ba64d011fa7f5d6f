"""Plain Parquet output for write-once results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicksieve.session import temporary_settings

# Without concurrent file writers, each task would first sort all its rows by the partition columns.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def write_parquet(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Fails if ``path`` already exists."""
    with temporary_settings(
        df.sparkSession, _CONCURRENT_WRITERS_CONF if partition_columns else {}
    ):
        df.write.partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
