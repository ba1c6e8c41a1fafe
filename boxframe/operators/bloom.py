"""Bloom filter joins of large rows against a small key set, which keep non-matching rows out of the shuffle.

The keys are stored in a blocked Bloom filter: a table of at most ``FILTER_WORDS`` 64-bit words regardless of the
number of keys, so it is always safe to broadcast. The false positive rate is 0.5% at 4 million keys and 50% at
30 million. Beyond that the filter stops helping, but it never affects the join results.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.operators.skew import skew_join

FILTER_WORDS = 1 << 20
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


def narrow(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter ``rows`` to those whose join key is in ``keys``, plus false positives, without shuffling ``rows``."""
    return _probe_bloom_filter(rows, keys, on, "left_semi")


def semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the ``rows`` whose join key is in ``keys``. ``keys`` is read twice."""
    return skew_join(narrow(rows, keys, on), keys.select(*on), on, "left_semi")


def bloom_left_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` to a lookup table that matches few of them. Both are read twice, so both should be scans."""
    unmatched_df = _probe_bloom_filter(rows, lookup_df, on, "left_anti")
    null_cols = [
        F.lit(None).cast(field.dataType)
        for field in lookup_df.schema
        if field.name not in on
    ]
    return skew_join(narrow(rows, lookup_df, on), lookup_df, on).union(
        unmatched_df.select("*", *null_cols)
    )


def _probe_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in on)
    )
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bitmask = _bits(key_hash)
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_df),
        (bloom_df["_word"] == word_index)
        & (bloom_df["_bits"].bitwiseAND(bitmask) == bitmask),
        how,
    )


def _bits(key_hash: Column) -> Column:
    positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_BIT_OFFSETS
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    )
    return functools.reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
