"""File source for directories of log files, each a JSON array with one action per line."""

from __future__ import annotations

import logging
import re
import threading
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from heapq import nsmallest
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicksieve.files import File, Folder

# Temporary names that copy tools use for files that are still being written.
IN_PROGRESS_FILE_PATTERN = r"^\.|\._COPYING_$"

# Renames are slow on remote storage, so run several in parallel.
_PARALLEL_MOVES = 8

# Each directory listing retains only the oldest pending files, enough to fill this many deliveries.
_DELIVERIES_PER_LISTING = 20

_log = logging.getLogger(__name__)


def _escape_file_name(name: str) -> str:
    """URL-encode colons, percent signs and a leading dot or underscore so that Spark can read the file."""
    escaped = re.sub(r"[:%]|^[._]", lambda match: f"%{ord(match[0]):02X}", name)
    return (
        escaped
        if len(escaped.encode()) <= 240
        else f"{uuid.uuid4().hex}-{re.sub('[:%]', '-', name[-40:])}"
    )


def _unescape_file_name(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _file_name() -> Column:
    """Return the decoded input file name. Spark URL-encodes it, except for plus signs."""
    return _unescape_file_name(F.col("_metadata.file_name"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each non-empty file as one row with ``file_id`` (the file name) and ``content``."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        _file_name().alias("file_id"), F.col("value").alias("content")
    )


class Spool:
    """A landing directory that producers move completed log files into. Names matching ``ignore`` are skipped.

    Files are staged as *deliveries*: hidden subdirectories of at most ``max_files_per_trigger`` files
    with escaped names. The stream reads only one marker file per delivery, and a single rename moves a
    delivery to ``archive`` (default: the ``_completed`` subdirectory). File names can therefore be reused,
    and micro-batches avoid per-file operations. Only one relay may consume a spool at a time.

    A line's arrival time is its file's modification time, clamped so that it never precedes an earlier
    delivery. ``arrival`` can override it with an expression over ``file_name``. Pending files are staged in
    arrival order regardless of backlog size, so splitting a backlog does not interleave old and new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        archive: str | None = None,
        arrival: Column | None = None,
        max_files_per_trigger: int = 10_000,
        ignore: str = IN_PROGRESS_FILE_PATTERN,
    ):
        self.spark = spark
        self._inbox = Folder(spark, path)
        self._taken, self._notices = (
            Folder(spark, self._inbox / f"_relay/{name}")
            for name in ("taken", "notices")
        )
        self._archive = Folder(spark, archive or self._inbox / "_completed")
        self._arrival = arrival
        self._ignore = re.compile(ignore)
        self._max_files_per_trigger = max_files_per_trigger
        self._one_taker = threading.Lock()
        self._own_notices: set[str] = set()
        for folder in (self._taken, self._notices, self._archive):
            folder.make()

    def waiting(self) -> Iterator[File]:
        """Iterate over the completed files that have not been staged yet."""
        return (
            file for file in self._inbox.files() if not self._ignore.search(file.name)
        )

    def take_in(self) -> None:
        """Stage pending files, oldest first, and write markers for the new deliveries and any left by a crash."""
        with self._one_taker:
            self._give_notice()
            limit = _DELIVERIES_PER_LISTING * self._max_files_per_trigger
            delivery_size = self._max_files_per_trigger
            while files := [
                file for _, file in nsmallest(limit, self._arrivals(limit))
            ]:
                num_moved = sum(
                    self._deliver(files[start : start + delivery_size])
                    for start in range(0, len(files), delivery_size)
                )
                if len(files) < limit or not num_moved:
                    return

    def deliveries(self) -> DataFrame:
        """Stream the IDs of new deliveries in a ``delivery`` column, one per micro-batch."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=1, ignoreMissingFiles=True
        )
        return reader.json(self._notices.uri, "delivery string")

    def lines(self, delivery_id: str) -> DataFrame | None:
        """Read a delivery as ``file_name``, ``arrived_at`` and ``value``, or return ``None`` if it is archived.

        Lines are delimited by LF, CRLF or CR. Large files are split across tasks.
        """
        if not self._taken.exists(delivery_id):
            return None
        min_arrival = F.timestamp_millis(F.lit(int(delivery_id.partition("-")[0])))
        arrived_at = F.greatest("_metadata.file_modification_time", min_arrival).alias(
            "arrived_at"
        )
        lines_df = self.spark.read.text(self._taken / delivery_id)
        lines_df = lines_df.select(
            _unescape_file_name(_file_name()).alias("file_name"), arrived_at, "value"
        )
        return (
            lines_df
            if self._arrival is None
            else lines_df.withColumn("arrived_at", self._arrival)
        )

    def set_aside(self, delivery_id: str, file_name: str) -> None:
        """Quarantine an unreadable file in the ``_unreadable`` subdirectory and log a warning."""
        self._inbox.make(f"_unreadable/{delivery_id}")
        self._taken.move(
            f"{delivery_id}/{file_name}",
            destination := self._inbox / f"_unreadable/{delivery_id}/{file_name}",
        )
        _log.warning("a spooled file cannot be read, and was moved to %s", destination)

    def retire(self, delivery_id: str) -> None:
        """Archive a published delivery."""
        if self._taken.exists(delivery_id):
            self._taken.move(delivery_id, self._archive / delivery_id)
        if delivery_id in self._own_notices:
            self._own_notices.remove(delivery_id)
            self._notices.remove(delivery_id)

    def _arrivals(self, chunk_size: int) -> Iterator[tuple[int, File]]:
        """Yield (arrival time in epoch microseconds, file) for each pending file."""
        pending = self.waiting()
        while files := list(islice(pending, chunk_size)):
            arrival_by_name = {}
            if self._arrival is not None:
                names_df = self.spark.createDataFrame(
                    pa.table({"file_name": [file.name for file in files]})
                )
                arrival_by_name = dict(
                    names_df.select(
                        "file_name", F.unix_micros(self._arrival).alias("at")
                    )
                    .dropna()
                    .collect()
                )
            yield from (
                (arrival_by_name.get(file.name, 1000 * file.modified_millis), file)
                for file in files
            )

    def _deliver(self, files: list[File]) -> int:
        # This directory's modification time stores the high-water mark of arrival times.
        clock_dir = "_relay/clock"
        min_arrival_ms = (
            self._inbox.modified_millis(clock_dir)
            if self._inbox.exists(clock_dir)
            else 0
        )
        delivery_id = f"{min_arrival_ms:013d}-{uuid.uuid4().hex}"
        self._taken.make(delivery_id)
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            num_moved = sum(
                pool.map(
                    lambda file: self._taken.take(
                        file, f"{delivery_id}/{_escape_file_name(file.name)}"
                    ),
                    files,
                )
            )
        if num_moved < len(files):
            _log.warning(
                "%d files in %s cannot be moved, and stay there",
                len(files) - num_moved,
                self._inbox.uri,
            )
        self._inbox.make(clock_dir)
        max_modified_ms = max(file.modified_millis for file in files)
        self._inbox.set_modified_millis(
            clock_dir,
            max(min_arrival_ms, min(max_modified_ms, int(time.time() * 1000))),
        )
        self._give_notice()
        return num_moved

    def _give_notice(self) -> None:
        existing_markers = self._notices.names()
        for delivery_id in self._taken.names():
            if delivery_id not in existing_markers:
                self._own_notices.add(delivery_id)
                self._notices.write_json(delivery_id, {"delivery": delivery_id})
