"""Tests for the data and options passed to the Kafka and Cassandra connectors. Their I/O is mocked, so no server is needed."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from clicksieve.operators.alerts import to_alert_writes
from clicksieve.sinks.alerts import (
    AlertStore,
    CassandraSink,
    ConnectorSink,
    ConsoleSink,
)
from clicksieve.sinks.text import export_alerts
from clicksieve.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.builders import T0, make_df, rows


@pytest.fixture
def alerts(spark):
    flagged_df = make_df(
        spark,
        "ip string, datets timestamp, reason string",
        [("192.0.2.9'", T0 + 95_459.9, "1")],
    )
    return to_alert_writes(flagged_df, 60)


@pytest.fixture
def saved(monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((rows(writer._df), options)),
    )
    return calls


def test_open_topic_parses_kafka_urls_and_folder_paths():
    assert open_topic("kafka://a:9092,b:9092/actions") == KafkaTopic(
        "a:9092,b:9092", "actions"
    )
    assert open_topic("kafka://a:9092/actions?kafka.group.id=fraud").options == {
        "kafka.group.id": "fraud"
    }
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_kafka_records_are_mapped_to_message_schema(spark, monkeypatch):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = make_df(spark, schema, [(None, b"{}", "actions", 3, 2**40, T0)])
    load_calls = []
    for reader_cls in (DataStreamReader, DataFrameReader):
        monkeypatch.setattr(
            reader_cls,
            "load",
            lambda _, **options: load_calls.append(options) or records_df,
        )
    topic = KafkaTopic("broker:9092", "actions", 500, {"startingOffsets": "earliest"})
    expected_df = make_df(spark, "topic_messages", [(3, 2**40, T0, b"{}")])
    for messages_df in (topic.subscribe(spark), topic.read(spark)):
        assert (messages_df.dtypes, rows(messages_df)) == (
            expected_df.dtypes,
            rows(expected_df),
        )
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "actions",
        **topic.options,
    }
    assert load_calls == [
        {**common_options, "maxOffsetsPerTrigger": "500"},
        common_options,
    ]


def test_lines_are_published_to_kafka(spark, saved):
    KafkaTopic("broker:9092", "actions").publish(
        make_df(spark, "file string, value string", [("log", "[{},")])
    )
    options = {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "actions",
    }
    assert saved == [([(b"[{},",)], options)]


def test_folder_topic_publish_is_idempotent_per_write_id(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    line_df = make_df(spark, "value string", [("x",)])
    for write_id in ("relay-0", "relay-0", "relay-1", None):
        topic.publish(line_df, write_id)
    assert (
        rows(topic.read(spark).filter("arrived_at IS NOT NULL"), "value")
        == [(b"x",)] * 3
    )


def test_cassandra_sink_writes_key_columns_with_ttl(alerts, saved):
    sink = CassandraSink("ads.alerts")
    for batch_df in (alerts, alerts.limit(0), to_alert_writes(alerts, None)):
        sink.add(batch_df)
    options = {
        "format": "org.apache.spark.sql.cassandra",
        "mode": "append",
        "keyspace": "ads",
        "table": "alerts",
    }
    assert saved == [
        (rows(alerts, "ip", "datets"), {**options, "ttl": ttl}) for ttl in ("60", "0")
    ]
    with pytest.raises(ValueError, match="share their time to live"):
        sink.add(alerts.union(to_alert_writes(alerts, 600)))


def test_connector_sink_writes_alerts_in_configured_format(spark, alerts, tmp_path):
    sink = ConnectorSink(
        "orc", {"path": str(tmp_path)}, ["ip", "reason"], max_writers=1
    )
    sink.add(alerts.union(alerts))
    assert rows(spark.read.orc(str(tmp_path))) == [("192.0.2.9'", "1")] * 2
    assert len(list(tmp_path.glob("*.orc"))) == 1


def test_alerts_can_be_echoed_to_console_when_written(spark, alerts, tmp_path, capsys):
    store = AlertStore(spark, f"{tmp_path}/store")
    ConsoleSink(then=store).add(alerts)
    export_alerts(alerts, f"{tmp_path}/text", echo=True)
    assert capsys.readouterr().out.count("192.0.2.9'|2025-03-09T02:30:59") == 2
    assert store.live().count() == 1
