"""A filter of fixed size for keys that may be anywhere in a large table.

A sieve is a bitmap of 2^24 bits, held as at most 2^12 rows of 64 words of 64 bits, 2 MB in
all, so it can always be broadcast. It lets every row through whose key is in the set, and a
few others; an exact join follows. It saves shuffling rows that have no partner. With very
many keys it lets everything through, which costs time and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _place(key: Column) -> tuple[Column, Column, Column]:
    """Row, word in the row, and bit in the word."""
    place = F.shiftrightunsigned(F.xxhash64(key), 40)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    return F.shiftright(place, 12), F.shiftright(place, 6).bitwiseAND(F.lit(63)).cast("int"), bit


def sieve(keys: Column, table: DataFrame) -> DataFrame:
    """The bitmap of ``keys`` of ``table``."""
    row, word, bit = _place(keys)
    words = table.select(row.alias("_row"), word.alias("_word"), bit.alias("_bit")).groupBy("_row", "_word").agg(F.bit_or("_bit").alias("_bits"))
    held = words.groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_held"))
    return held.select("_row", F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.col("_held")[i], F.lit(0))).alias("_words"))


def _held(key: Column) -> Column:
    row, word, bit = _place(key)
    return (row == F.col("_row")) & (F.get("_words", word).bitwiseAND(bit) != 0)


def sift(table: DataFrame, key: Column, bitmap: DataFrame) -> DataFrame:
    """Rows of ``table`` whose key may be among those of the bitmap."""
    return table.join(F.broadcast(bitmap), _held(key)).select(*table.columns)


def sift_out(table: DataFrame, key: Column, bitmap: DataFrame) -> DataFrame:
    """The other rows of ``table``: their key is surely not among those of the bitmap."""
    return table.join(F.broadcast(bitmap), _held(key), "left_anti")
