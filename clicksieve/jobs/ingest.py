"""Batch ingestion of stored messages and log files, and replay of actions to a topic.

Each load parses its input once and writes plain Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicksieve.functions import wire
from clicksieve.operators.parsing import (
    ACTION_COLUMNS,
    accepted,
    validate_messages,
    parse_actions,
    rejected,
    repair_messages,
    with_event_time,
)
from clicksieve.plans.workspace import materialize
from clicksieve.sinks.parquet import write_parquet
from clicksieve.sinks.snapshots import SnapshotTable
from clicksieve.sinks.table import AppendTable
from clicksieve.sources.tables import MESSAGE_KEY
from clicksieve.sources.topics import Topic


class LoadResult(NamedTuple):
    """The output of a load: the ``outcome=accepted`` and ``outcome=rejected`` partitions."""

    actions: DataFrame
    rejects: DataFrame


def store_actions(messages: DataFrame, output: str) -> DataFrame:
    """Parse raw messages into actions, write them as a typed table and return it."""
    return write_parquet(parse_actions(messages), output)


def _write_by_outcome(
    df: DataFrame, output: str, *reject_only_columns: str
) -> LoadResult:
    outcome = F.when(F.col("problem").isNull(), "accepted").otherwise("rejected")
    stored = write_parquet(df.withColumn("outcome", outcome), output, "outcome")
    return LoadResult(
        stored.filter(F.col("outcome") == "accepted").drop(
            "outcome", "problem", *reject_only_columns
        ),
        stored.filter(F.col("outcome") == "rejected").drop("outcome", *ACTION_COLUMNS),
    )


def load_messages(messages: DataFrame, output: str) -> LoadResult:
    """Write valid messages as actions, and invalid ones as rejects with their raw bytes and ``problem``."""
    return _write_by_outcome(validate_messages(messages), output, "value")


def _file_reject_reason(content: Column) -> Column:
    is_blank = content.isNull() | ~content.rlike(r"\S")
    return F.when(is_blank, "empty").when(
        ~wire.is_valid_json(F.try_validate_utf8(content), "["), "malformed"
    )


def load_files(files: DataFrame, output: str) -> LoadResult:
    """Load actions from whole log files (``file_id``, ``content``) and record the rejected files.

    A file that is not a single valid JSON array is rejected entirely, as ``empty`` or ``malformed``.
    Within a valid file, elements that are not valid actions are skipped.
    """
    content = F.col("content")
    is_valid_file = F.col("problem").isNull()
    elements = files.withColumn("problem", _file_reject_reason(content)).select(
        "file_id",
        "problem",
        F.inline_outer(F.when(is_valid_file, wire.read_action_array(content))),
    )
    is_action = F.col("ip").isNotNull() & F.col("ts").isNotNull()
    return _write_by_outcome(
        with_event_time(elements).filter(is_action | ~is_valid_file), output
    )


def land_once(table: AppendTable, actions: DataFrame, write: str | None = None) -> None:
    """Deduplicate actions against a table partitioned by arrival time, and append the new ones.

    A duplicate has the same arrival time as its original, so only the incoming actions' partitions are
    scanned. Messages without an offset cannot be deduplicated and are all appended.
    """
    has_offset = F.col("msg_offset").isNotNull()
    existing_keys = table.read(table.partitions_of(actions), without=write).select(
        *MESSAGE_KEY
    )
    new_actions = (
        actions.filter(has_offset)
        .distinct()
        .join(existing_keys, MESSAGE_KEY, "left_anti")
    )
    table.append(new_actions.unionByName(actions.filter(~has_offset)), write)


def recover_rejects(quarantine: SnapshotTable, actions: AppendTable) -> DataFrame:
    """Move quarantined messages that ``repair_messages`` can fix to the action table, and return their actions.

    Actions are appended, unless already present, before being removed from quarantine, so an interrupted or
    repeated run causes no data loss or duplicates. Messages without an offset are matched by their field values.
    """
    recovered, is_missing_offset = None, F.col("msg_offset").isNull()

    def repair_and_append(rejects: DataFrame) -> DataFrame:
        nonlocal recovered
        repaired = materialize(repair_messages(rejects))
        recovered = accepted(repaired).select(actions.schema.names)
        existing = actions.read(
            actions.partitions_of(recovered.filter(is_missing_offset))
        ).filter(is_missing_offset)
        land_once(actions, recovered.exceptAll(existing))
        return rejected(repaired)

    quarantine.rewrite(repair_and_append)
    return (
        recovered.filter(~is_missing_offset)
        .distinct()
        .union(recovered.filter(is_missing_offset))
    )


def replay(actions: DataFrame, topic: Topic, write: str | None = None) -> None:
    """Publish actions in the wire format so that detectors can reprocess historical traffic."""
    topic.publish(actions.select(wire.encode_action().alias("value")), write)
