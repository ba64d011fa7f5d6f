"""Data quality checks for missing, corrupt and duplicate records in the input feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.distinct import bit_mask
from clicksieve.functions.ratio import is_click, is_view
from clicksieve.functions.time import floor_to, utc_day
from clicksieve.functions.wire import ACTION_FIELDS, is_plausible_time, non_empty_lines
from clicksieve.operators.parsing import validate_messages, with_event_time
from clicksieve.plans.ordered import with_previous_position
from clicksieve.plans.skew import find_hot_keys, salted_join, skew_join
from clicksieve.plans.workspace import materialize

# Offsets are checked in pages, using a bitmap with one bit per offset. A task sorts at most one block at a time.
_OFFSETS_PER_PAGE = 64
_BLOCK_SIZE = 1 << 24
_PAGE_KEY = ("partition_id", "page")


def _find_pages_with_gaps(offsets: DataFrame) -> DataFrame:
    """Return the pages with an offset gap in or just before them, each with the ``previous`` fetched offset."""
    pages = offsets.groupBy(*_PAGE_KEY).agg(
        F.count("*").alias("fetches"),
        F.bit_count(F.bit_or(bit_mask(F.col("msg_offset") - F.col("page")))).alias(
            "present"
        ),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    expected_count = F.col("last") - F.coalesce(F.col("previous") + 1, "first") + 1
    return with_previous_position(pages, ["partition_id"], "last", _BLOCK_SIZE).filter(
        F.col("present") < expected_count
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between the fetched messages of each topic partition.

    Most offset pages are complete, so only messages in pages with gaps are shuffled and sorted.
    """
    offset = F.col("msg_offset")
    previous = F.col("previous")
    offsets = messages.select(
        "partition_id",
        "msg_offset",
        "arrived_at",
        floor_to(offset, _OFFSETS_PER_PAGE).alias("page"),
    )
    pages_with_gaps = materialize(
        _find_pages_with_gaps(offsets).select(*_PAGE_KEY, "previous", "fetches")
    )
    page_window = Window.partitionBy(*_PAGE_KEY).orderBy(offset)
    return (
        salted_join(
            offsets,
            pages_with_gaps,
            _PAGE_KEY,
            find_hot_keys(pages_with_gaps, _PAGE_KEY, "fetches"),
        )
        .groupBy(*_PAGE_KEY, "previous", "msg_offset")
        .agg(F.min("arrived_at").alias("resumed_at"))
        .withColumn("previous", F.coalesce(F.lag(offset).over(page_window), previous))
        .filter(offset > previous + 1)
        .select(
            "partition_id",
            (previous + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - 1 - previous).alias("missing"),
            "resumed_at",
        )
    )


def count_daily_defects(df: DataFrame) -> DataFrame:
    """Count unvalidated action rows with each defect, per UTC arrival day. A row may have several defects."""
    distinct_rows = (
        with_event_time(df)
        .groupBy(utc_day("arrived_at").alias("arrival_day"), *ACTION_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.col("ts") > F.col("arrived_at")).alias("ahead"),
        )
    )

    def count_invalid(is_valid: Column) -> Column:
        return F.sum(F.when(is_valid, 0).otherwise(F.col("copies")))

    return distinct_rows.groupBy("arrival_day").agg(
        F.sum("copies").alias("row_count"),
        count_invalid(F.col("ip").isNotNull()).alias("no_ip"),
        count_invalid(is_plausible_time(F.col("unix_time"))).alias("bad_time"),
        F.sum("ahead").alias("ahead"),
        count_invalid(F.col("category_id").isNotNull()).alias("no_category"),
        count_invalid(is_click() | is_view()).alias("other_type"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report line and action counts, time range and integrity checks per log file (``file_id``, ``content``).

    ``complete`` is false for a truncated file, and ``copy_of`` identifies the first file with the same
    content. Files are compared by SHA-256 digest, so their contents are never shuffled.
    """
    content = F.col("content")
    lines = files.select("file_id", F.explode(non_empty_lines(content)).alias("value"))
    action_time = F.when(F.col("problem").isNull(), F.col("ts"))
    line_totals = (
        validate_messages(lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count(action_time).alias("actions"),
            F.min(action_time).alias("first_ts"),
            F.max(action_time).alias("last_ts"),
        )
    )
    has_brackets = content.rlike(r"\A\s*\[") & content.rlike(r"\]\s*+\z")
    digests = files.select(
        "file_id",
        F.sha2(content, 256).alias("digest"),
        F.coalesce(has_brackets, F.lit(False)).alias("complete"),
    )
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("original"))
    return (
        skew_join(digests, originals, ["digest"], "left")
        .join(line_totals, "file_id", "left")
        .select(
            "file_id",
            F.zeroifnull("line_count").alias("line_count"),
            F.zeroifnull("actions").alias("actions"),
            "first_ts",
            "last_ts",
            "complete",
            F.nullif(F.col("original"), F.col("file_id")).alias("copy_of"),
        )
    )
