"""Message topics backed by Kafka or by a directory.

A message has ``partition_id``, ``msg_offset``, ``arrived_at`` and a binary ``value``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.files import Folder, generate_temp_name
from clicksieve.sinks.table import resolve_write_name
from clicksieve.sources.tables import MESSAGE_SCHEMA, stream_parquet

_TYPICAL_MESSAGE_BYTES = 100


class Topic(Protocol):
    """Interface for reading from and publishing to a message topic."""

    def subscribe(self, spark: SparkSession, max_bytes: int | None = None) -> DataFrame:
        """Stream messages in batches of about ``max_bytes``, unless the topic sets its own limit."""

    def read(self, spark: SparkSession) -> DataFrame:
        """The messages that the topic holds now. A topic that does not exist is an error."""

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Publish each row's ``value`` as a message. A replayed batch has the same ``write_id``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector. ``publish`` is not idempotent: a retry writes duplicates.
    """

    servers: str
    name: str
    max_messages_per_trigger: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def subscribe(self, spark: SparkSession, max_bytes: int | None = None) -> DataFrame:
        max_messages = self.max_messages_per_trigger or -(
            -(max_bytes or 0) // _TYPICAL_MESSAGE_BYTES
        )
        rate_limit = {"maxOffsetsPerTrigger": str(max_messages)} if max_messages else {}
        return _kafka_records_to_messages(
            spark.readStream.load(
                format="kafka", **self._options(subscribe=self.name, **rate_limit)
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return _kafka_records_to_messages(
            spark.read.load(format="kafka", **self._options(subscribe=self.name))
        )

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        # Publish without a key so that a high-traffic IP does not cause partition skew.
        values_df = messages.select(F.col("value").cast("binary"))
        values_df.write.save(
            format="kafka", mode="append", **self._options(topic=self.name)
        )


def _kafka_records_to_messages(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory. ``publish`` is atomic, and idempotent per ``write_id``.

    Published rows keep their offsets and arrival times if present. Otherwise, offsets are null and
    the arrival time is the publish time.

    Subscribers track every file name in case old files are moved in. If files are only added through
    ``publish``, ``remembered_days`` bounds that state without data loss, regardless of backlog size.
    """

    path: str
    max_files_per_trigger: int | None = None
    remembered_days: int | None = None

    def _folder(self, spark: SparkSession) -> Folder:
        folder = Folder(spark, self.path)
        if not folder.exists():
            folder.make()
        return folder

    def subscribe(self, spark: SparkSession, max_bytes: int | None = None) -> DataFrame:
        limits = self.max_files_per_trigger, max_bytes, self.remembered_days
        return stream_parquet(spark, self._folder(spark).uri, MESSAGE_SCHEMA, *limits)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        folder = self._folder(messages.sparkSession)
        target_dir = resolve_write_name(write_id)
        temp_dir = generate_temp_name()
        null_long = F.lit(None).cast("long")
        defaults = {
            "partition_id": null_long,
            "msg_offset": null_long,
            "arrived_at": F.current_timestamp(),
        }
        missing_columns = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        output_df = messages.withColumns(missing_columns).select(
            *defaults, F.col("value").cast("binary")
        )
        try:
            output_df.write.parquet(folder / temp_dir)
            if not folder.exists(target_dir):
                folder.move(temp_dir, folder / target_dir)
        finally:
            folder.remove(temp_dir)


def open_topic(address: str) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name[?option=value&...]`` or at a directory path."""
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    location, _, query_string = address.removeprefix("kafka://").partition("?")
    servers, _, name = location.partition("/")
    if not (servers and name):
        raise ValueError(
            f"a Kafka address reads kafka://host:port/topic, not kafka://{location}"
        )
    return KafkaTopic(servers, name, options=dict(parse_qsl(query_string)))
