"""Starting, awaiting and stopping streaming queries.

Every job takes ``every_seconds``. A number sets a processing-time trigger, and the job runs until it is
stopped. ``None`` sets an ``availableNow`` trigger: the job processes all available data and terminates,
and the next run resumes from its checkpoint.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicksieve.files import Folder
from clicksieve.plans.workspace import cached, scratch_scope
from clicksieve.session import temporary_settings

# Takes a micro-batch and a write id, which stays the same if the batch is replayed after a crash.
BatchHandler = Callable[[DataFrame, str], object]

# How far event time may lag behind the latest action before a window closes.
WATERMARK_SECONDS = 1

_QUERY_DEFAULTS = {
    # Keep state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a hot ip's sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A batch is only cached for seconds, and compressing it costs nearly as much as parsing it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

_POLL_SECONDS = 1
_QUERY_START_LOCK = threading.Lock()


class MaintenanceTask:
    """A callback that a job runs outside its micro-batches: after an ``availableNow`` run and on ``Job.catch_up``.

    If ``every_seconds`` is set, a background thread also runs ``on_interval`` (default: ``callback``) periodically.
    """

    def __init__(
        self,
        callback: Callable[[], object],
        every_seconds: float | None,
        on_interval: Callable | None = None,
    ):
        self.error: Exception | None = None
        self._work = callback
        self._one_at_a_time = threading.Lock()
        self._stopped = threading.Event()
        self._thread = threading.Thread(
            target=self._repeat,
            args=(on_interval or callback, every_seconds),
            daemon=True,
        )
        if every_seconds is not None:
            self._thread.start()

    def _repeat(self, callback: Callable[[], object], every_seconds: float) -> None:
        try:
            while not self._stopped.wait(max(every_seconds, _POLL_SECONDS)):
                with self._one_at_a_time:
                    callback()
        except Exception as error:
            self.error = error

    def work(self) -> None:
        with self._one_at_a_time:
            self._work()

    def finish(self) -> None:
        if not self._stopped.is_set():
            self.stop()
            self.work()

    def stop(self) -> None:
        self._stopped.set()
        if self._thread.is_alive():
            self._thread.join()


class Job:
    """A job's running queries and maintenance tasks, ordered from upstream to downstream.

    When used as a context manager, it stops them on exit.
    """

    def __init__(self, steps: Sequence[StreamingQuery | MaintenanceTask]):
        self._steps = list(steps)
        self._chores = [step for step in steps if isinstance(step, MaintenanceTask)]
        self.queries = [step for step in steps if not isinstance(step, MaintenanceTask)]

    def __add__(self, other: Job) -> Job:
        return Job(self._steps + other._steps)

    def __enter__(self) -> Job:
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    @contextmanager
    def stopped_on_error(self) -> Iterator[Job]:
        """Stop this job if the block raises, so a failure to start later steps does not leave it orphaned."""
        try:
            yield self
        except BaseException:
            self.stop()
            raise

    def wait(self, timeout_seconds: float = float("inf")) -> bool:
        """Block until the job terminates, returning ``False`` on timeout. If a step fails, stop the rest and raise.

        An ``availableNow`` run is complete only after this returns ``True``.
        """
        deadline = time.monotonic() + timeout_seconds
        with self.stopped_on_error():
            while not all(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                for error in filter(None, (task.error for task in self._chores)):
                    raise error
                if time.monotonic() >= deadline:
                    return False
            for task in self._chores:
                task.finish()
        return True

    def catch_up(self) -> None:
        """Block until a job with a processing-time trigger has processed all available data."""
        for step in self._steps:
            if isinstance(step, MaintenanceTask):
                step.work()
            else:
                step.processAllAvailable()

    def stop(self, timeout_seconds: float = 30) -> None:
        """Stop the job, waiting up to ``timeout_seconds`` for in-flight batches so they need not be replayed."""
        deadline = time.monotonic() + timeout_seconds
        for task in self._chores:
            task.stop()
        for query in self.queries:
            while _is_busy(query) and time.monotonic() < deadline:
                time.sleep(_POLL_SECONDS / 20)
            query.stop()


def _is_busy(query: StreamingQuery) -> bool:
    status = query.status
    return query.isActive and status["isTriggerActive"] and status["isDataAvailable"]


def with_watermark(
    actions: DataFrame, delay_seconds: int | None = WATERMARK_SECONDS
) -> DataFrame:
    """Apply an event-time watermark of ``delay_seconds``. With ``None``, skip it so that windows never close."""
    return (
        actions
        if delay_seconds is None
        else actions.withWatermark("ts", f"{delay_seconds} seconds")
    )


def write_parquet_stream(
    df: DataFrame, path: str, checkpoint: str, name: str, every_seconds: int | None
) -> Job:
    """Append a stream to a Parquet folder, exactly once. Read it with ``spark.read.parquet``."""
    writer = df.writeStream.format("parquet").option("path", path)
    return _start_query(df.sparkSession, writer, checkpoint, name, every_seconds)


def foreach_batch(
    df: DataFrame,
    handle: BatchHandler,
    checkpoint: str,
    name: str,
    every_seconds: int | None,
) -> Job:
    """Call ``handle`` on each micro-batch of a stateless stream."""
    writer = df.writeStream.foreachBatch(partial(_run_batch_handler, handle))
    return _start_query(df.sparkSession, writer, checkpoint, name, every_seconds)


def foreach_stateful_batch(
    df: DataFrame,
    output_mode: str,
    handle: BatchHandler,
    checkpoint: str,
    name: str,
    every_seconds: int | None,
    *,
    reads_once: bool = False,
) -> Job:
    """Like ``foreach_batch``, for the non-empty output of a stateful stream in ``append`` or ``update`` mode.

    Each batch is fully computed once, regardless of what the handler does, because that commits its state.
    Set ``reads_once`` if the handler itself consumes every row exactly once: it then receives every batch,
    including empty ones, without the batch being cached and counted first.
    Adaptive query execution, which Spark disables for stateful streams, is re-enabled inside the handler.
    """

    def handle_with_aqe(batch: DataFrame, number: int) -> None:
        with temporary_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            _run_batch_handler(handle, batch, number)

    def materialize_and_handle(batch: DataFrame, number: int) -> None:
        with cached(batch):
            if batch.count():
                handle_with_aqe(batch, number)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(
        handle_with_aqe if reads_once else materialize_and_handle
    )
    return _start_query(df.sparkSession, writer, checkpoint, name, every_seconds)


def _run_batch_handler(handle: BatchHandler, batch: DataFrame, number: int) -> None:
    # The query id is stable across restarts. A new checkpoint resets both the query id and the batch numbers.
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    with scratch_scope():
        handle(batch, f"{query_id}-{number:09d}")


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    name: str,
    every_seconds: int | None,
) -> Job:
    """Start a query, applying defaults for unset session configs. Add a suffix if the name is already in use."""
    location = Folder(spark, checkpoint).uri
    defaults = dict(_QUERY_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    with _QUERY_START_LOCK:
        if any(query.name == name for query in spark.streams.active):
            name = f"{name}-{uuid.uuid4().hex[:8]}"
        unset = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with temporary_settings(spark, unset):
            return Job(
                [
                    writer.queryName(name)
                    .option("checkpointLocation", location)
                    .trigger(**trigger)
                    .start()
                ]
            )
