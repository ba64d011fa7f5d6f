"""Mutable merge-on-read tables. Changes are appended, and partitions are periodically compacted into snapshots.

A partition consists of its latest snapshot plus the appended directories that the snapshot's manifest does
not list as replaced. A snapshot therefore commits in a single rename, readers see each row once, and
concurrent appends are preserved. If two snapshots are written concurrently, the second commit fails.
"""

from __future__ import annotations

import re
import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicksieve.files import generate_temp_name
from clicksieve.plans.skew import skew_join
from clicksieve.sinks.table import Layout, Schema, Table, resolve_write_name

RETENTION_SECONDS = 3600
MAX_WRITES = 100

_MANIFEST_FILE = "_snapshot.json"
_SNAPSHOT_PREFIX = "write=000000000-"

# Per table, the directories this process created and when it saw each superseded. Only these are ever deleted.
_created_in_this_run: dict[str, dict[str, float]] = defaultdict(dict)


class ConcurrentRewriteError(RuntimeError):
    """Another writer replaced a partition after this one read it. No data was lost, and it is safe to retry."""


class _PartitionVersion(NamedTuple):
    """Point-in-time partition state: all directories, active paths, snapshot generation and committed writes."""

    folders: list[str]
    current: list[str]
    generation: int
    writes: list[str]


def _get_replayable_writes(writes: list[str]) -> list[str]:
    """Return the writes that could be replayed, in order: named writes, keeping only each stream's last batch."""
    last_index = {
        re.sub(r"-\d{9}$", "-", name): index for index, name in enumerate(writes)
    }
    return [
        writes[index]
        for index in sorted(last_index.values())
        if not writes[index].startswith("unnamed.")
    ]


class SnapshotTable(Table):
    """A table that supports appends and partition overwrites.

    Superseded directories are deleted after ``retention_seconds`` (never if ``None``), so reads must finish
    within that time. Those from earlier runs are left to the table owner; see ``superseded``. A partition
    is compacted once it has ``max_writes`` active directories. Read the table through this class: a plain
    Parquet reader would also see superseded rows, so such reads are deliberately made to fail.
    """

    _home = "_rows/"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        layout: Layout | None = None,
        *,
        retention_seconds: float | None = RETENTION_SECONDS,
        max_writes: int = MAX_WRITES,
        **extra_metadata,
    ):
        super().__init__(spark, path, schema, layout, **extra_metadata)
        self.retention_seconds = retention_seconds
        self.max_writes = max_writes
        self._made = _created_in_this_run[self._folder.uri]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default). Later writes do not affect the result."""
        return self._shown(self._stored(self._versions(partitions)))

    def read_near(self, df: DataFrame, without: str | None = None) -> DataFrame:
        """Read the table pruned to the partitions and buckets of ``df``. The result may include extra rows.

        A write that depends on stored rows should pass its own name as ``without`` to exclude earlier attempts.
        """
        partitions, buckets = self._locate(df)
        return self._shown(self._stored(self._versions(partitions), without, buckets))

    def append(self, df: DataFrame, write: str | None = None) -> DataFrame:
        """Append rows and read them back, so downstream steps do not recompute them."""
        write, paths = resolve_write_name(write), []
        with self._drafted(df) as staged_paths:
            for partition, version in self._versions(staged_paths).items():
                if write in version.writes:
                    paths += [
                        path
                        for path in version.current
                        if self._write_of(path) == write
                    ]
                    continue
                if len(version.current) >= self.max_writes:
                    with suppress(ConcurrentRewriteError):
                        self.compact([partition])
                sequence_number = 1 + max(
                    (int(re.search(r"\d+", name)[0]) for name in version.folders),
                    default=0,
                )
                paths.append(
                    self._move_in(
                        staged_paths[partition],
                        partition,
                        f"write={sequence_number:09d}-{write}",
                    )
                )
        self.tidy_up()
        return self._load(paths).drop("write")

    def extend_groups(
        self, df: DataFrame, group_columns: Sequence[str], write: str
    ) -> tuple[DataFrame, DataFrame | None]:
        """Like ``append``, but also return the rows that other writes added to the same groups.

        ``group_columns`` must include the layout's columns. For a new table, the second result is ``None``.
        """
        was_new = self.is_new()
        appended_df = self.append(df, write)
        if was_new:
            return appended_df, None
        return appended_df, skew_join(
            self.read_near(appended_df, write),
            appended_df.select(*group_columns).distinct(),
            group_columns,
            "left_semi",
        )

    def replace(
        self, df: DataFrame, partitions: Iterable[str] = (), write: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows.

        If ``df`` is derived from this table, use ``rewrite``, which preserves concurrent appends.
        """
        with self._drafted(df) as staged_paths:
            self._switch(
                staged_paths, self._versions([*staged_paths, *partitions]), write
            )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable[str] | None = None,
        write: str | None = None,
    ) -> None:
        """Rewrite partitions (all by default) with ``transform``, which must not emit rows for other existing ones."""
        versions = self._versions(partitions)
        with self._drafted(
            transform(self._merged(self._stored(versions))), gather=True
        ) as staged_paths:
            self._switch(
                staged_paths,
                dict.fromkeys(staged_paths, _PartitionVersion([], [], 0, []))
                | versions,
                write,
            )

    def compact(self, partitions: Iterable[str] | None = None) -> None:
        """Merge each partition's directories into one snapshot without changing what readers see."""
        self.rewrite(lambda df: df, partitions)

    def last_write(self, partition: str) -> str | None:
        """Return the name of the latest write committed to a partition."""
        return next(reversed(self._version(partition).writes), None)

    def superseded(self) -> list[str]:
        """List the directories superseded by snapshots. The table owner may delete them."""
        return [
            self._folder / path
            for partition, version in self._versions(None).items()
            for name in version.folders
            if (path := f"{self._place(partition)}/{name}") not in version.current
        ]

    def tidy_up(self) -> None:
        """Delete directories past their retention period, and partitions left empty, if this run created them."""
        if self.retention_seconds is None:
            return
        # Delete oldest first, so a snapshot is never removed before the directories it supersedes.
        for path, superseded_at in sorted(
            self._made.copy().items(), key=lambda entry: entry[1]
        ):
            if (
                superseded_at + self.retention_seconds <= time.monotonic()
                and self._made.pop(path, None) is not None
            ):
                self._folder.remove(path)
                parent = path.rpartition("/")[0]
                if parent in self._made and self._folder.remove_if_empty(parent):
                    self._made.pop(parent, None)

    def _merged(self, df: DataFrame) -> DataFrame:
        """Merge rows from any number of writes into the smallest equivalent set of rows."""
        return df.drop("write")

    def _shown(self, df: DataFrame) -> DataFrame:
        """Convert stored rows to the view returned to readers."""
        return self._merged(df)

    def _create(self, metadata: dict) -> None:
        super()._create(metadata)
        self._folder.write_json(
            f"read-as-{metadata['kind']}.txt", "This folder is not plain Parquet."
        )

    @staticmethod
    def _write_of(path: str) -> str:
        return path.rpartition("write=")[2].partition("-")[2]

    def _version(self, partition: str) -> _PartitionVersion:
        partition_path = self._place(partition)
        write_dirs = [
            name
            for name in self._folder.names(partition_path)
            if name.startswith("write=")
        ]
        latest_snapshot = [
            name for name in write_dirs if name.startswith(_SNAPSHOT_PREFIX)
        ][-1:]
        manifest = (
            self._folder.read_json(
                f"{partition_path}/{latest_snapshot[0]}/{_MANIFEST_FILE}"
            )
            if latest_snapshot
            else {}
        )
        superseded_dirs = set(manifest.get("replaces", []))
        appended_dirs = [
            name
            for name in write_dirs
            if name not in superseded_dirs and not name.startswith(_SNAPSHOT_PREFIX)
        ]
        for path in (f"{partition_path}/{name}" for name in superseded_dirs):
            if self._made.get(path) == float("inf"):
                self._made[path] = time.monotonic()
        writes = [*manifest.get("writes", []), *map(self._write_of, appended_dirs)]
        active_paths = [
            f"{partition_path}/{name}" for name in latest_snapshot + appended_dirs
        ]
        return _PartitionVersion(
            write_dirs,
            active_paths,
            int(self._write_of(latest_snapshot[0])) if latest_snapshot else 0,
            writes,
        )

    def _versions(
        self, partitions: Iterable[str] | None
    ) -> dict[str, _PartitionVersion]:
        return {
            name: self._version(name)
            for name in (self.partitions() if partitions is None else partitions)
        }

    def _stored(
        self,
        versions: dict[str, _PartitionVersion],
        without: str | None = None,
        buckets: list[int] | None = None,
    ) -> DataFrame:
        active_paths = [
            path for version in versions.values() for path in version.current
        ]
        paths_to_read = [
            path
            for path in active_paths
            if _SNAPSHOT_PREFIX in path or self._write_of(path) != without
        ]
        return self._load(paths_to_read, buckets)

    def _move_in(self, staged_path: str, partition: str, dir_name: str) -> str:
        partition_path = self._place(partition)
        if not self._folder.exists(partition_path):
            self._folder.make(partition_path)
            self._made[partition_path] = float("inf")
        self._folder.move(staged_path, self._folder / f"{partition_path}/{dir_name}")
        self._made[f"{partition_path}/{dir_name}"] = float("inf")
        return f"{partition_path}/{dir_name}"

    def _switch(
        self,
        staged_paths: dict[str, str],
        base_versions: dict[str, _PartitionVersion],
        write: str | None,
    ) -> None:
        """Commit the next snapshot after each base version. Partitions with no staged data get an empty snapshot."""
        write = resolve_write_name(write)
        for partition, base in base_versions.items():
            if write in base.writes or not (partition in staged_paths or base.folders):
                continue
            staging_dir = generate_temp_name()
            try:
                if partition in staged_paths:
                    self._folder.move(
                        staged_paths[partition], self._folder / staging_dir
                    )
                manifest = {
                    "replaces": base.folders,
                    "writes": _get_replayable_writes([*base.writes, write]),
                }
                self._folder.write_json(f"{staging_dir}/{_MANIFEST_FILE}", manifest)
                if self._version(partition).generation != base.generation:
                    raise FileExistsError(partition)
                snapshot_path = self._move_in(
                    staging_dir,
                    partition,
                    f"{_SNAPSHOT_PREFIX}{base.generation + 1:09d}",
                )
            except FileExistsError as error:
                raise ConcurrentRewriteError(
                    self._folder / self._place(partition)
                ) from error
            finally:
                self._folder.remove(staging_dir)
            superseded_paths = [
                f"{self._place(partition)}/{name}" for name in base.folders
            ]
            owned_paths = [path for path in superseded_paths if path in self._made]
            # An empty snapshot is only needed while the directories it supersedes still exist.
            for path in (
                [*owned_paths, snapshot_path]
                if owned_paths == superseded_paths and partition not in staged_paths
                else owned_paths
            ):
                self._made[path] = min(self._made.get(path, 0), time.monotonic())
        self.tidy_up()


class KeyedTable(SnapshotTable):
    """A table with one row per ``key``, which must include the layout's columns. Upserts write only the changes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        layout: Layout | None = None,
        key: Sequence[str] = (),
        **options,
    ):
        if schema is not None:
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            schema = StructType(list(fields)).add("_deleted", "boolean")
        super().__init__(spark, path, schema, layout, key=key, **options)
        self.key: list[str] = self._description["key"]

    def upsert(
        self, df: DataFrame, delete: DataFrame | None = None, write: str | None = None
    ) -> None:
        """Delete the keys in ``delete`` and upsert the rows in ``df``."""
        changes_df = df.select(*self.schema.names[:-1], F.lit(False).alias("_deleted"))
        if delete is not None and not self.is_new():
            deleted_keys_df = (
                self.read_near(delete, write)
                .select(*self.key)
                .intersect(delete.select(*self.key))
            )
            changes_df = changes_df.unionByName(
                deleted_keys_df.withColumn("_deleted", F.lit(True)),
                allowMissingColumns=True,
            )
        self.append(changes_df, write)

    def _merged(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.key]
        latest = F.max_by(
            F.struct(*value_columns), F.struct("write", ~F.col("_deleted"))
        ).alias("latest")
        return (
            df.groupBy(*self.key)
            .agg(latest)
            .select(*self.key, "latest.*")
            .filter(~F.col("_deleted"))
        )

    def _shown(self, df: DataFrame) -> DataFrame:
        return self._merged(df).select(*self.schema.names[:-1])
