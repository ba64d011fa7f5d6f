"""SparkSession configuration for the CLI and the tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default Spark launches one listing task per spool file, and one read task per 32 files.
SMALL_FILES_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.files.openCostInBytes": "16k",
}

# Spark's default INT96 timestamps are slower to write and read than INT64 timestamps.
NUMERIC_TIMESTAMPS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Opt-in settings for streaming checkpoints on local disk, where renames are atomic and Hadoop already
# writes checksums. Spark's default checkpoint file manager spawns several processes per file.
LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

SESSION_DEFAULTS = {
    **SMALL_FILES_CONF,
    **NUMERIC_TIMESTAMPS_CONF,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Every micro-batch rebuilds its plan, and capturing each column's call site slows that down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode has small files and short tasks, so use finer input splits and smaller memory pages.
_LOCAL_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.buffer.pageSize": "4m",
}


def build_session(
    app_name: str = "clicksieve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on these defaults, so any session can be used."""
    local_conf = _LOCAL_DEFAULTS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
