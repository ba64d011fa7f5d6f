"""Joins on skewed keys.

``skew_join`` is for aggregated or deduplicated rows, and relies on adaptive query execution (AQE) to split
skewed partitions. AQE detects skew by compressed size and so misses millions of duplicates of one row,
which is why raw actions are joined with ``salted_join``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_SALT = 100_000

# This many hot keys take under 2 MB, and any key beyond the cap holds at most 0.001% of the rows.
_MAX_HOT_KEYS = 100_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_optimizer_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows, with the lineage of ``columns`` hidden from the optimizer.

    The optimizer then neither inlines their expressions into downstream filters nor assumes that the
    data is still partitioned by them. The barrier does not add a stage.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table in a way that lets AQE split the hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A lookup that was just aggregated by the same keys
    breaks the first condition, and a later aggregation breaks the second. The optimizer barriers restore both.
    """
    return add_optimizer_barrier(
        df.join(add_optimizer_barrier(lookup, keys), list(keys), how), keys
    )


def find_hot_keys(counts: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the keys that ``salted_join`` should salt, based on the row counts in ``count_col``.

    The hot keys affect only how rows are partitioned, never the result of the join.
    """
    spark = counts.sparkSession
    num_salts = F.least(
        F.ceil(F.col("rows") / ROWS_PER_SALT), F.lit(4 * get_shuffle_partitions(spark))
    )
    hot_keys = (
        counts.filter(F.col(count_col) > ROWS_PER_SALT)
        .groupBy(F.xxhash64(*keys).alias("_hot"))
        .agg(F.sum(count_col).alias("rows"))
        .orderBy(F.desc("rows"))
        .limit(_MAX_HOT_KEYS)
        .select("_hot", num_salts.alias("_salts"))
    )
    # Collect once so that both sides of the join see exactly the same hot keys.
    return spark.createDataFrame(hot_keys.toArrow())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Join on ``keys`` and any extra ``conditions``, salting ``hot_keys`` to spread their rows across tasks.

    Lookup rows for a hot key are replicated once per salt. A row's salt is derived deterministically from
    its content and input partition, so a retried task sends it to the same shuffle partition.
    """

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_hot_keys = side.join(
            F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_hot"), "left"
        )
        return with_hot_keys.select(*side.columns, salt.alias("_salt"))

    num_salts = F.col("_salts")
    row_salt = F.zeroifnull(
        F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.zeroifnull(num_salts - 1)))
    lookup_aliases = {name: f"_lookup_{name}" for name in (*keys, "_salt")}
    on = [
        *(F.col(name) == F.col(alias) for name, alias in lookup_aliases.items()),
        *conditions,
    ]
    joined = with_salt(df, row_salt).join(
        with_salt(lookup, all_salts).withColumnsRenamed(lookup_aliases), on, how
    )
    return joined.drop("_salt", *lookup_aliases.values())
