"""Drop rows that can't match before they are shuffled.

A join of a large table with a few keys would send every row of the large table, file
contents included, to the task of its key. ``possible_matches`` first marks the keys in a
bitmap of fixed size, which is broadcast however many keys there are, and keeps the rows
whose key is marked. Two keys may share a bit, so an exact join still has to follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 1,024 bitmaps of 4 KiB: at most 4 MiB are broadcast.
_BITMAPS, _BITS = 1024, 32_768


def _place(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_BITMAPS * _BITS))


def _marked(rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    marked = keys.select(_place(on).alias("_place")).groupBy(F.floor(F.col("_place") / _BITS).alias("_bitmap")).agg(
        F.expr(f"bitmap_construct_agg(_place % {_BITS})").alias("_bits"))
    placed = rows.withColumn("_place", _place(on)).withColumn("_bitmap", F.floor(F.col("_place") / _BITS))
    return placed.join(F.broadcast(marked), "_bitmap", how)


def _is_marked() -> Column:
    place = F.col("_place") % _BITS
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def possible_matches(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``on`` columns may equal those of a row of ``keys``; misses none, nulls aside."""
    return _marked(rows, keys, on, "inner").filter(_is_marked()).select(*rows.columns)


def split_by_match(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(possible matches, rows that surely match none); each row is in exactly one of them."""
    judged = _marked(rows, keys, on, "left").withColumn("_is_marked", _is_marked())
    return (judged.filter("_is_marked").select(*rows.columns), judged.filter("NOT _is_marked").select(*rows.columns))
