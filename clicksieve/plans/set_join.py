"""An exact set similarity self-join that avoids comparing every pair of sets that share a token.

1. Identical sets are deduplicated, and expanded again only in the result.
2. Tokens are ordered by ascending frequency. If a set may have s unshared tokens, the k-th token
   that it shares with a matching set is among its first s + k (prefix filtering; Chaudhuri
   et al. 2006, Wang et al. 2012). Sets are therefore grouped by their first s + 1 tokens only, so the
   most frequent tokens, such as one present in every set, generate no candidates.
3. A group that is still too large is split by the second shared token, then by the third, and so on
   as long as that does not increase the number of comparisons.
4. Within a group, a bitmap of each set's hashed tokens prunes most pairs in a few instructions
   (Sandes et al. 2020), with no false negatives.
5. The remaining candidates are verified by counting shared tokens, one row per token, so no set is
   ever held in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicksieve.functions.distinct import bit_mask
from clicksieve.plans.skew import get_shuffle_partitions, skew_join
from clicksieve.plans.workspace import materialize, materialize_with_metrics

_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")


@dataclass(frozen=True)
class OverlapThresholds:
    """The minimum overlap for two sets to match, and the minimum size for a set to be considered."""

    min_shared: int = 1
    min_jaccard: Fraction = Fraction(0)
    min_size: int = 1

    def needed(self, size: Column) -> Column:
        """Return the minimum number of tokens that a set of this size must share with any match."""
        numerator, denominator = self.min_jaccard.as_integer_ratio()
        return F.greatest(
            F.lit(self.min_shared), F.ceil(size * numerator / denominator)
        )

    def holds(self, shared: Column, size_a: Column, size_b: Column) -> Column:
        """Return whether two sets of these sizes with ``shared`` common tokens meet the overlap thresholds."""
        return shared >= self.needed(size_a + size_b - shared)


@dataclass(frozen=True)
class JoinTuning:
    """Performance settings that control how the join is partitioned. They never affect the result.

    A split is accepted if it multiplies the comparison count by at most ``max_split_cost``. Truly similar
    sets co-occur in every subgroup, so splitting them only adds work.
    """

    small_group: int = 256
    tile: int = 256
    sortable_set: int = 1_000_000
    max_split_cost: float = 1.0


def find_overlapping_sets(
    members: DataFrame, thresholds: OverlapThresholds, tuning: JoinTuning = JoinTuning()
) -> DataFrame:
    """Return all pairs of sets that meet the thresholds, given distinct rows of ``id`` and ``token``.

    The result has ``id_a`` < ``id_b``, the number of ``shared`` tokens and their ``jaccard`` similarity.
    """
    members = materialize(members)
    sets = materialize(
        _summarize_sets(members, max(thresholds.min_size, thresholds.min_shared))
    )
    distinct_sets = sets.filter(F.col("id") == F.col("original")).drop("original")
    tokens = materialize(
        _rank_tokens_by_frequency(members, distinct_sets, thresholds, tuning)
    )

    candidates = _generate_candidate_pairs(tokens, thresholds, tuning)
    tokens_a = tokens.select(F.col("id").alias("id_a"), "token")
    tokens_b = tokens.select(F.col("id").alias("id_b"), "token")
    verified = (
        skew_join(
            skew_join(candidates, tokens_a, ["id_a"]),
            tokens_b,
            ["id_b", "token"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .filter(thresholds.holds(F.col("shared"), F.col("size_a"), F.col("size_b")))
    )
    self_pairs = distinct_sets.filter(F.col("copies") > 1).select(
        *_alias_side_columns("a", _set_struct()),
        *_alias_side_columns("b", _set_struct()),
        F.col("size").alias("shared"),
    )
    return _expand_duplicate_sets(verified.unionByName(self_pairs), sets, tuning)


def _set_struct() -> Column:
    """Pack a set's metadata into a struct that sorts by size."""
    return F.struct("size", "id", "copies")


def _alias_side_columns(side: str, set_struct: Column) -> list[Column]:
    return [
        set_struct[name].alias(f"{name}_{side}") for name in ("id", "size", "copies")
    ]


def _bitmap_aggs() -> list[Column]:
    """Build XOR bitmap aggregates. Each token flips one bit, so two sets differ in no more bits than tokens."""
    bit_index = F.pmod(F.hash("token"), F.lit(64 * len(_BITMAP_COLUMNS)))
    word = F.floor(bit_index / 64)
    mask = bit_mask(bit_index % 64)
    return [
        F.bit_xor(F.when(word == index, mask).otherwise(0)).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    ]


def _summarize_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's size and bitmap, plus the minimum id and count of the sets with identical tokens."""
    # Sets are treated as identical if their sizes and two independent 64-bit token digests match.
    digests = [
        F.bit_xor(F.xxhash64(F.lit(seed), "token")).alias(f"digest_{seed}")
        for seed in (1, 2)
    ]
    dedup_keys = ["size", "digest_1", "digest_2"]
    sets = (
        members.groupBy("id")
        .agg(F.count("*").alias("size"), *digests, *_bitmap_aggs())
        .filter(F.col("size") >= min_size)
    )
    canonical_sets = sets.groupBy(*dedup_keys).agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    return skew_join(sets, canonical_sets, dedup_keys).select(
        "id", "size", "original", "copies", *_BITMAP_COLUMNS
    )


def _rank_tokens_by_frequency(
    members: DataFrame,
    sets: DataFrame,
    thresholds: OverlapThresholds,
    tuning: JoinTuning,
) -> DataFrame:
    """Return the tokens that occur in multiple sets, each with its ``position`` in its set by ascending frequency.

    If a set is too large to sort in one task, all its tokens get position 1, which only adds candidates.
    """
    tokens = skew_join(members, sets, ["id"])
    frequencies = tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    oversized_set_salt = F.when(F.col("size") > tuning.sortable_set, F.col("token"))
    position = F.row_number().over(
        Window.partitionBy("id", oversized_set_salt).orderBy("frequency", "token")
    )
    return (
        skew_join(tokens, frequencies, ["token"])
        .withColumns({"position": position, "needed": thresholds.needed(F.col("size"))})
        .filter(F.col("frequency") > 1)
    )


class _PrefixLevel(NamedTuple):
    """Sets grouped by ``depth`` shared tokens, with the number of comparisons needed to pair them."""

    depth: int
    entries: DataFrame
    cost: int
    crowded_cost: int


def _is_in_prefix(depth: int) -> Column:
    """Return whether a token ranks early enough in its set to be the ``depth``-th token shared with a match."""
    return F.col("position") <= F.col("size") - F.col("needed") + depth


def _build_prefix_level(
    entries: DataFrame, depth: int, tuning: JoinTuning
) -> _PrefixLevel:
    """Add each entry's group size (``crowd``) and whether to pair it without further splitting (``pair_now``).

    A set is paired within its current group when the group is small, when that is cheaper than indexing it
    by every possible next token, or when it is required because a match need not share another token.
    """
    group_size = F.col("crowd")
    num_next_tokens = F.col("size") - F.col("needed") + depth + 1 - F.col("position")
    pair_now = (
        (group_size <= tuning.small_group)
        | (num_next_tokens > group_size)
        | (F.col("needed") <= depth)
    )
    group_sizes = (
        entries.groupBy("group").agg(F.count("*").alias("crowd")).filter(group_size > 1)
    )
    materialized, costs = materialize_with_metrics(
        skew_join(entries, group_sizes, ["group"]).withColumn("pair_now", pair_now),
        cost=F.zeroifnull(F.sum(group_size)),
        crowded_cost=F.zeroifnull(F.sum(F.when(~F.col("pair_now"), group_size))),
    )
    return _PrefixLevel(depth, materialized, **costs)


def _split_large_groups(
    level: _PrefixLevel, tokens: DataFrame, tuning: JoinTuning
) -> _PrefixLevel:
    """Split large groups by indexing their sets under every possible next shared token."""
    depth = level.depth + 1
    sort_key = F.struct("frequency", "token")
    to_split = level.entries.filter(~F.col("pair_now")).select(
        "id", "group", sort_key.alias("after")
    )
    entries = skew_join(to_split, tokens.filter(_is_in_prefix(depth)), ["id"]).filter(
        sort_key > F.col("after")
    )
    return _build_prefix_level(
        entries.withColumn("group", F.xxhash64("group", "token")).drop("after"),
        depth,
        tuning,
    )


def _build_prefix_groups(tokens: DataFrame, tuning: JoinTuning) -> DataFrame:
    """Assign sets to prefix groups. Every matching pair shares a group where at least one has ``pair_now`` set."""
    level = _build_prefix_level(
        tokens.filter(_is_in_prefix(1)).withColumn("group", F.xxhash64("token")),
        1,
        tuning,
    )
    finalized = level.entries.limit(0)
    while level.crowded_cost:
        next_level = _split_large_groups(level, tokens, tuning)
        if next_level.cost > tuning.max_split_cost * level.crowded_cost:
            break
        finalized = finalized.unionByName(level.entries)
        level = next_level
    return finalized.unionByName(level.entries.withColumn("pair_now", F.lit(True)))


def _generate_candidate_pairs(
    tokens: DataFrame, thresholds: OverlapThresholds, tuning: JoinTuning
) -> DataFrame:
    """Return distinct candidate pairs, smaller set first. The result is a superset of the matching pairs."""
    entries = _build_prefix_groups(tokens, tuning).select(
        "group",
        "crowd",
        "pair_now",
        "size",
        *_BITMAP_COLUMNS,
        _set_struct().alias("set"),
    )
    other_entries = entries.withColumnsRenamed(
        {
            name: f"other_{name}"
            for name in ("pair_now", "size", *_BITMAP_COLUMNS, "set")
        }
    )
    size, other_size, this_set, other_set = map(
        F.col, ("size", "other_size", "set", "other_set")
    )
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in _BITMAP_COLUMNS
    )
    max_overlap = F.least(
        size, other_size, F.shiftright(size + other_size - hamming_distance, 1)
    )
    return (
        _tiled_join(entries.filter("pair_now"), other_entries, "group", "crowd", tuning)
        .filter(
            thresholds.holds(max_overlap, size, other_size)
            & ((this_set < other_set) | ~F.col("other_pair_now"))
        )
        .select(
            *_alias_side_columns("a", F.least(this_set, other_set)),
            *_alias_side_columns("b", F.greatest(this_set, other_set)),
        )
        .distinct()
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, key: str, count_col: str, tuning: JoinTuning
) -> DataFrame:
    """Join on ``key``, splitting each key's right-side rows (counted in ``count_col``) into tiles across tasks.

    The output can be far larger than the input, which adaptive query execution cannot predict, so the
    number of partitions is fixed.
    """
    num_tiles = F.ceil(F.col(count_col) / tuning.tile)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    replicated = left.withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
    tiled = right.withColumn(
        "tile", F.pmod(F.xxhash64(*right.columns), num_tiles)
    ).drop(count_col)
    on = [key, "tile"]
    return (
        replicated.repartition(num_partitions, *on)
        .join(tiled.repartition(num_partitions, *on), on)
        .drop("tile")
    )


def _expand_duplicate_sets(
    pairs: DataFrame, sets: DataFrame, tuning: JoinTuning
) -> DataFrame:
    """Expand pairs of deduplicated sets into pairs of all the ids they represent."""
    for side in ("a", "b"):
        id_mapping = sets.select("original", "copies", "id").toDF(
            f"id_{side}", f"copies_{side}", side
        )
        pairs = _tiled_join(pairs, id_mapping, f"id_{side}", f"copies_{side}", tuning)
    return pairs.filter(
        (F.col("id_a") != F.col("id_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("id_a"),
        F.greatest("a", "b").alias("id_b"),
        "shared",
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias(
            "jaccard"
        ),
    )
