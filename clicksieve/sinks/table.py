"""Partitioned Parquet tables with idempotent writes that are safe to retry after a crash.

Spark writes to a hidden staging directory, and each partition is then renamed to its own directory::

    <table>/day=2025-03-04/write=<name>/part-*.parquet

Nothing is overwritten, so an interrupted write loses no rows, and a retry with the same write name
commits only the missing partitions. Any number of processes may append concurrently.
The table owner may drop old partitions by deleting their directories.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clicksieve.files import Folder, generate_temp_name
from clicksieve.functions.time import DAY, floor_to, utc_day

Schema = StructType | str

METADATA_FILE = "_table.json"

_NUM_BUCKETS = 1024


class Layout(NamedTuple):
    """A table's partitioning: by UTC day or another interval of a timestamp column, or unpartitioned.

    Files are sorted by a hash of the ``bucket_by`` column, so point lookups skip most Parquet pages.
    """

    time_column: str | None = None
    span_seconds: int = DAY
    bucket_by: str | None = None

    @property
    def label(self) -> str:
        return "day" if self.time_column and self.span_seconds == DAY else "part"

    def partition(self) -> Column:
        """Return a row's partition value: a date, the interval start in epoch seconds, or ``all``."""
        if self.time_column is None:
            return F.lit("all")
        if self.span_seconds == DAY:
            return utc_day(self.time_column).cast("string")
        return floor_to(F.unix_seconds(self.time_column), self.span_seconds).cast(
            "string"
        )

    def bucket(self) -> Column:
        return (
            F.pmod(F.hash(self.bucket_by), F.lit(_NUM_BUCKETS))
            if self.bucket_by
            else F.lit(0)
        )


def resolve_write_name(write: str | None) -> str:
    """Validate that a write name is path-safe and return it, or generate a unique one if it is ``None``."""
    if write is not None and not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", write):
        raise ValueError(
            f"a write is named with letters, digits, '_', '.' and '-', not {write!r}"
        )
    return write or f"unnamed.{uuid.uuid4().hex}"


class Table:
    """Opens the table at a path, creating an empty one if it is missing and a schema is given.

    The layout is fixed at creation, and opening the table with a different one is an error.
    """

    # The subdirectory that contains the partitions.
    _home = ""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        layout: Layout | None = None,
        **extra_metadata,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        table_type = type(self).__name__
        if not self._folder.exists(METADATA_FILE):
            if schema is None:
                raise FileNotFoundError(f"no table at {path}")
            declared_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            normalized_schema = StructType(
                [
                    StructField(field.name, field.dataType)
                    for field in declared_schema.toNullable()
                ]
            )
            metadata = {
                "kind": table_type,
                "home": self._home,
                "schema": normalized_schema.jsonValue(),
                "layout": layout or Layout(),
            }
            # Another process may be creating the same table.
            with suppress(FileExistsError):
                self._create(metadata | extra_metadata)
        self._description = self._folder.read_json(METADATA_FILE)
        if self._description["kind"] != table_type:
            raise ValueError(
                f"{path} must be opened as {self._description['kind']}, not as {table_type}"
            )
        if self._description.get("home", "") != self._home:
            raise ValueError(
                f"{path} was written by an earlier version of this library"
            )
        self.schema = StructType.fromJson(self._description["schema"])
        self.layout = Layout(*self._description["layout"])
        if layout not in (None, self.layout):
            raise ValueError(f"{path} has the {self.layout}, not the {layout}")

    def partitions(self) -> list[str]:
        """List the partitions that have a directory."""
        prefix = f"{self.layout.label}="
        return [
            name.removeprefix(prefix)
            for name in self._folder.names(self._home)
            if name.startswith(prefix)
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the existing partitions that the rows of ``df`` map to."""
        return self._locate(df)[0]

    def is_new(self) -> bool:
        return not self._folder.has_entry(self._home, f"{self.layout.label}=")

    def _create(self, metadata: dict) -> None:
        self._folder.write_json(METADATA_FILE, metadata)

    def _locate(self, df: DataFrame) -> tuple[list[str], list[int]]:
        """Return the existing partitions and the buckets that the rows of ``df`` map to."""
        if self.is_new():
            return [], []
        partitions, buckets = df.agg(
            F.collect_set(self.layout.partition()), F.collect_set(self.layout.bucket())
        ).first()
        return (
            sorted(
                name for name in partitions if self._folder.exists(self._place(name))
            ),
            buckets,
        )

    def _place(self, partition: str) -> str:
        return f"{self._home}{self.layout.label}={partition}"

    def _load(
        self, relative_paths: Iterable[str], buckets: list[int] | None = None
    ) -> DataFrame:
        """Read the given directories, including each row's write name in the ``write`` column."""
        schema = (
            StructType(list(self.schema))
            .add("_bucket", "integer")
            .add("write", "string")
        )
        paths = [self._folder / path for path in relative_paths]
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0).drop("_bucket")
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._folder / self._home)
            .parquet(*paths)
        )
        if self.layout.bucket_by and buckets and len(buckets) < _NUM_BUCKETS / 2:
            df = df.filter(f"_bucket IN ({', '.join(map(str, buckets))})")
        return df.select(*self.schema.names, "write")

    @contextmanager
    def _drafted(self, df: DataFrame, gather: bool = False) -> Iterator[dict[str, str]]:
        """Write ``df`` to a temporary staging directory and yield a mapping from partition to staged path."""
        staging_dir = generate_temp_name()
        partition_column = self.layout.label
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in self.schema
        ]
        output_df = df.select(
            *typed_columns, self.layout.partition().alias(partition_column)
        )
        # Late rows span many short intervals. Rebalance so that every task does not write a small file to each.
        if gather or self.layout.span_seconds < DAY:
            output_df = output_df.hint("rebalance", partition_column)
        if self.layout.bucket_by:
            output_df = output_df.withColumn(
                "_bucket", self.layout.bucket()
            ).sortWithinPartitions(partition_column, "_bucket")
        try:
            output_df.write.parquet(
                self._folder / staging_dir, partitionBy=partition_column
            )
            yield {
                name.partition("=")[2]: f"{staging_dir}/{name}"
                for name in self._folder.names(staging_dir)
                if "=" in name
            }
        finally:
            self._folder.remove(staging_dir)


class AppendTable(Table):
    """An append-only table that any Parquet reader can read directly."""

    def read(
        self, partitions: Iterable[str] | None = None, without: str | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default).

        A write that depends on stored rows should pass its own name as ``without`` to exclude earlier attempts.
        """
        df = self._load(
            map(self._place, self.partitions() if partitions is None else partitions)
        )
        return (df if without is None else df.filter(F.col("write") != without)).drop(
            "write"
        )

    def append(self, df: DataFrame, write: str | None = None) -> DataFrame:
        """Append rows and read them back, so downstream steps do not recompute them."""
        write = resolve_write_name(write)
        with self._drafted(df) as staged_paths:
            target_paths = {
                partition: f"{self._place(partition)}/write={write}"
                for partition in staged_paths
            }
            for partition, path in target_paths.items():
                if not self._folder.exists(path):
                    self._folder.make(self._place(partition))
                    self._folder.move(staged_paths[partition], self._folder / path)
        return self._load(target_paths.values()).drop("write")
