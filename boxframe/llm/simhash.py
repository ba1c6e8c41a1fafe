"""SimHash fingerprints of word windows and their Hamming distance index, built from native Spark expressions."""

import random
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64

_VOTES_PER_LEVEL = 18
_WORDS_PER_REGION = 3


def with_fingerprint(windows: DataFrame, max_words: int) -> DataFrame:
    """Replace ``window``, an odd-length array of word hashes, with ``fingerprint``, their bitwise majority vote.

    A carry-save adder tree counts the votes for all 64 bits in parallel, at a few machine operations per word. Each
    tree level is one projection, and all levels compile into a single stage. Windows shorter than ``max_words``,
    which must also be odd, are padded with pairs of votes that cancel out.
    """
    other_cols = windows.drop("window").columns
    top_digit = max_words.bit_length() - 1
    bias = (1 << top_digit) - (max_words + 1) // 2

    # Adder terms keyed by binary digit. The bias makes a majority carry into the top digit.
    terms = {digit: ["-1L"] * (bias >> digit & 1) for digit in range(top_digit + 1)}
    remaining_positions = range(max_words)
    while remaining_positions or any(
        len(terms[digit]) > 1 for digit in range(top_digit)
    ):
        adder_exprs, terms = _build_adder_level(terms, top_digit)
        votes = {
            f"vote_{position}": _vote_sql(position)
            for position in remaining_positions[:_VOTES_PER_LEVEL]
        }
        terms[0] += votes
        remaining_positions = remaining_positions[_VOTES_PER_LEVEL:]
        passthrough_cols = (
            [*other_cols, "window"] if remaining_positions else other_cols
        )
        select_exprs = [
            *passthrough_cols,
            *(f"{expr} AS {name}" for name, expr in (adder_exprs | votes).items()),
        ]
        # explode() makes codegen start a new Java method. A single method would be too large for the JVM to compile.
        windows = windows.selectExpr(*select_exprs, "explode(array(0))")
    return windows.selectExpr(
        *other_cols, f"{' | '.join(terms[top_digit])} AS fingerprint"
    )


def region_salt(position: int) -> int:
    """Return the salt for a word's region. Without it, windows that repeat common words would all hash similarly."""
    return random.Random(position // _WORDS_PER_REGION).getrandbits(
        FINGERPRINT_BITS - 1
    )


def probe_keys(radius: int) -> Column:
    """Return the lookup keys for ``fingerprint``, one per block."""
    return F.array(
        *(_block_key(block, radius, 0) for block in range(_n_blocks(radius)))
    )


def index_keys(radius: int) -> Column:
    """Return the index keys for ``fingerprint``: each block and all of its single-bit flips.

    Two fingerprints within Hamming distance ``radius`` differ by at most one bit in some block (Norouzi et al., 2012).
    """
    flip_masks = [
        0,
        *(1 << bit for bit in range(FINGERPRINT_BITS // _n_blocks(radius))),
    ]
    return F.array(
        *(
            _block_key(block, radius, mask)
            for block in range(_n_blocks(radius))
            for mask in flip_masks
        )
    )


def _n_blocks(radius: int) -> int:
    return max(2, radius // 2 + 1)


def _block_key(block: int, radius: int, flip_mask: int) -> Column:
    width = FINGERPRINT_BITS // _n_blocks(radius)
    return F.expr(
        f"((fingerprint >>> {block * width}) & {(1 << width) - 1}L) ^ {block << width | flip_mask}L"
    )


def _vote_sql(position: int) -> str:
    return f"coalesce(get(window, {position}) ^ {region_salt(position)}L, {-(position % 2)}L)"


def _build_adder_level(
    terms: dict[int, list[str]], top_digit: int
) -> tuple[dict[str, str], dict[int, list[str]]]:
    """Sum each digit's terms three at a time. Return the new column expressions by name, and their names by digit."""
    sums = defaultdict(list, {top_digit: list(terms[top_digit])})
    for digit in range(top_digit):
        pending = terms[digit] + ["0L"] * (len(terms[digit]) == 2)
        while len(pending) >= 3:
            a, b, c, *pending = pending
            sums[digit].append(f"{a} ^ {b} ^ {c}")
            sums[digit + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
        sums[digit] += pending
    names = {
        digit: [f"digit_{digit}_{i}" for i in range(len(sums[digit]))]
        for digit in range(top_digit + 1)
    }
    return {
        name: expr for digit in names for name, expr in zip(names[digit], sums[digit])
    }, names
