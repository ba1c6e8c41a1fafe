"""Numeric expressions: finiteness checks, strict parsing and deterministic random sampling."""

import functools
import math
import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent. Spark's casts would also accept "1d", "0x1p2" and "NaN".
_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,9})?\s*\z"


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions)


def is_finite(*values: Column | str) -> Column:
    """Return true if no value is null, NaN or infinite, else false. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(all_of(F.abs(value) < math.inf for value in values), F.lit(False))


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is invalid."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse a string as a long, accepting both "3" and "3.0". Return null if it is not an integer."""
    value = text.try_cast("decimal(38, 18)")
    return F.when(
        text.rlike(_NUMBER_PATTERN) & (value == F.floor(value)), value.try_cast("long")
    )


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide two non-negative integers and round up, without overflow or floating-point arithmetic."""
    return F.call_function("div", dividend, F.lit(divisor)) + (
        dividend % divisor > 0
    ).cast("long")


def list_size(items: Column | str) -> Column:
    """Return the array length, treating a null array as empty."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("long")


def lengths_differ(*arrays: Column | str) -> Column:
    sizes = [list_size(items) for items in arrays]
    return F.least(*sizes) != F.greatest(*sizes)


def array_sum(
    items: Column | str, value_fn: Callable[[Column], Column], data_type: str = "long"
) -> Column:
    """Sum ``value_fn`` over an array's elements, returning 0 for a null or empty array."""
    zero = F.lit(0).cast(data_type)
    return F.coalesce(
        F.aggregate(items, zero, lambda acc, item: acc + value_fn(item)), zero
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def seeded_hash(seed: int, *key: Column | str) -> Column:
    """Return a 64-bit hash of the seed and key that is independent of partitioning and task retries."""
    return F.xxhash64(F.lit(seed).cast("long"), *key)


def uniform(
    hash_input: Column, salt: str, low: float = 0.0, high: float = 1.0
) -> Column:
    """Derive a uniform sample in ``[low, high)`` from a hash. Different salts give independent samples."""
    return (
        F.shiftrightunsigned(F.xxhash64(hash_input, F.lit(salt)), 11)
        * ((high - low) / 2**53)
        + low
    )
