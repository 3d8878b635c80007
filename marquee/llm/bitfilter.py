"""Blocked Bloom filters made of and used by DataFrame functions alone.

A filter is an array of 64-bit blocks. A key picks one block and a few bits
in it, so a test reads one array element. The array is the result of an
uncorrelated scalar subquery; its length is a parameter, never the data's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bits(key: Column, hashes: int) -> Column:
    """``hashes`` bits of a 64-bit block, picked by different parts of a hash."""
    h = F.xxhash64(key, F.lit("bits"))
    bits = F.lit(0).cast("long")
    for i in range(hashes):
        place = F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def build(keys: DataFrame, column: str, blocks: int, hashes: int = 4) -> Column:
    """Filter of the values of ``column``, as a scalar subquery of ``blocks`` longs."""
    spark = keys.sparkSession
    found = keys.select(_block(F.col(column), blocks).alias("block"), _bits(F.col(column), hashes).alias("bits"))
    every = spark.range(0, blocks, 1, 1).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("bits"))
    words = found.unionByName(every).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    dense = words.agg(F.array_sort(F.collect_list(F.struct("block", "bits"))).alias("words"))
    return dense.select(F.col("words.bits")).scalar()


def may_contain(words: Column, key: Column, blocks: int, hashes: int = 4) -> Column:
    """False only if ``key`` was surely not put into the filter."""
    bits = _bits(key, hashes)
    return F.get(words, _block(key, blocks)).bitwiseAND(bits) == bits
