"""Distinct counts with bounded memory."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds on a theta sketch's lgNomEntries (log2 of its nominal capacity).
_MIN_ROOM, _MAX_ROOM = 4, 26


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set, for use in bitmaps."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def to_sketch_input(column: str) -> Column:
    """Hash non-null strings for a distinct-count sketch, which would otherwise ignore empty strings."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def capped_count_distinct(column: str, limit: int) -> Column:
    """Return an aggregate that counts distinct non-null values, capped at ``limit + 1``.

    A theta sketch is exact up to its capacity, and once full its estimate never drops below that. With a
    capacity above the limit, it determines exactly whether the limit is exceeded using a few hundred bytes.
    """
    lg_nom_entries = min(max((limit + 1).bit_length(), _MIN_ROOM), _MAX_ROOM)
    return F.least(
        F.theta_sketch_estimate(
            F.theta_sketch_agg(to_sketch_input(column), lg_nom_entries)
        ),
        F.lit(limit + 1),
    )
