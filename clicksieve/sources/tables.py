"""Readers for the tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clicksieve.files import Folder

MESSAGE_SCHEMA = (
    "partition_id bigint, msg_offset bigint, arrived_at timestamp, value binary"
)
MESSAGE_KEY = ["partition_id", "msg_offset"]

TABLE_SCHEMAS = {
    "ad_actions": "unix_time bigint, category_id string, ip string, type string, arrived_at timestamp",
    "topic_messages": MESSAGE_SCHEMA,
    "stray_messages": MESSAGE_SCHEMA,
    "spool_files": "file_id bigint, file_name string, moved_at timestamp, content string",
    "alert_writes": "ip string, datets timestamp, reason string, written_at timestamp, ttl_seconds int",
    "ip_labels": "ip string, is_bot boolean",
    "detector_settings": (
        "setting_id bigint, window_seconds int, max_actions int, max_categories int, "
        "max_ratio double, zero_views_as_one boolean"
    ),
}

# With the default maxFileAge, a file stream silently skips files a week older than the newest it has seen.
_UNLIMITED_FILE_AGE_DAYS = 36_500

# Micro-batch size limit for jobs without a watermark. With a watermark, splitting an out-of-order
# backlog across batches would make rows late.
BYTES_PER_TRIGGER = 8 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream a table. Without a ``max_bytes`` limit, existing data is read in one batch, so none of it is late."""
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], max_bytes=max_bytes
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
    max_bytes: int | None = None,
    max_file_age_days: int | None = None,
) -> DataFrame:
    """Stream Parquet data from a directory (recursively) or from a single file.

    A batch holds at most ``max_files`` files or, if that is unset, as many as fit in ``max_bytes`` (at least one).
    Files are read oldest first. Processed file names are tracked indefinitely, or for ``max_file_age_days``
    relative to the newest file read, in which case new files with an older timestamp are skipped.
    """
    max_file_age = f"{max_file_age_days or _UNLIMITED_FILE_AGE_DAYS}d"
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=max_file_age
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    location = Folder(spark, path)
    if not location.is_file():
        return reader.parquet(location.uri)
    # A file stream requires a directory or a glob, so match a single file with a glob.
    parent, _, name = location.uri.rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")
