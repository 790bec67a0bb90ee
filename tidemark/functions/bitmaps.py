"""Sets of offsets as bitmaps: a row per block of 32,768 offsets instead of one per record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_of(offset: str | Column) -> Column:
    """Number of the block that holds an offset."""
    return F.bitmap_bucket_number(offset)


def offsets_as_bits(offset: str | Column) -> Column:
    """Aggregate: the bitmap of a block's offsets."""
    return F.bitmap_construct_agg(F.bitmap_bit_position(offset))


def in_bits(offset: str | Column, bits: str | Column) -> Column:
    """Whether an offset is in its block's bitmap; a null bitmap holds none."""
    place = F.bitmap_bit_position(offset)
    byte = F.substring(bits, F.shiftright(place, 3).cast("int") + 1, F.lit(1))
    return F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (place % 8).cast("int")) == 1, F.lit(False))
