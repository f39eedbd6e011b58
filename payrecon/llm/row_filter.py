"""Leave out most rows that a join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap that every task gets has 8 MB, in parts as long as Spark's bitmaps.
BITS, PART_BITS = 1 << 26, 1 << 15


def _bitmap(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """The bitmap of the wanted keys, and the condition that joins a row with the
    one part of it that holds the row's key."""
    place = lambda of: F.pmod(F.xxhash64(of[key]), F.lit(BITS))
    bitmaps = (wanted.where(wanted[key].isNotNull()).select(place(wanted).alias("place"))
               .groupBy(F.floor(F.col("place") / PART_BITS).alias("part"))
               .agg(F.bitmap_construct_agg(F.col("place") % PART_BITS).alias("bitmap")))
    at = place(rows)
    byte = F.substring(bitmaps["bitmap"], F.floor(at % PART_BITS / 8).cast("int") + 1, F.lit(1))
    held = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (at % 8).cast("int")) == 1
    return F.broadcast(bitmaps), (F.floor(at / PART_BITS) == bitmaps["part"]) & rows[key].isNotNull() & held


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` may occur in the same column of ``wanted``.

    All that do occur are kept, and a few others whose hash meets that of a
    wanted key: the more keys are wanted, the more of them.  A join with
    ``wanted`` should follow.  Rows without a key are dropped.
    """
    return rows.join(*_bitmap(rows, wanted, key), "left_semi")


def mark_likely(rows: DataFrame, wanted: DataFrame, key: str, mark: str) -> DataFrame:
    """All rows, with a column ``mark`` that is true for those that
    ``likely_among`` keeps.  No row is shuffled."""
    bitmaps, held = _bitmap(rows, wanted, key)
    return rows.join(bitmaps, held, "left").select(*[rows[c] for c in rows.columns], bitmaps["part"].isNotNull().alias(mark))
