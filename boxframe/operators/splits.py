"""Deterministic train, validation and test splits."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxframe.functions.numbers import ceil_div, seeded_hash, uniform
from boxframe.operators.skew import RunningAggregate, add_running_aggregates

SPLITS = ("train", "val", "test")
SEED = 101
TRAIN_FRACTION = 0.7
VAL_FRACTION_OF_REST = 0.5

# Each group's hash range is divided into 2**12 blocks that are ranked independently.
_BLOCK_BITS = 12


def target_split_sizes(
    n: Column, train: float = TRAIN_FRACTION, val_of_rest: float = VAL_FRACTION_OF_REST
) -> dict[str, Column]:
    """Compute ``n_train``, ``n_val`` and ``n_test`` for ``n`` rows, using integer arithmetic so they always sum to ``n``."""

    def ceil_multiply(count: Column, fraction: Fraction) -> Column:
        return ceil_div(
            count.cast("decimal(19, 0)") * fraction.numerator, fraction.denominator
        )

    if not (0 <= train <= 1 and 0 <= val_of_rest <= 1):
        raise ValueError("Shares must lie between 0 and 1")
    n_holdout = ceil_multiply(n, 1 - Fraction(str(train)))
    n_test = ceil_multiply(n_holdout, 1 - Fraction(str(val_of_rest)))
    return {"n_train": n - n_holdout, "n_val": n_holdout - n_test, "n_test": n_test}


def split_dataset(
    df: DataFrame,
    key: Sequence[str],
    by: Sequence[str] = (),
    train: float = TRAIN_FRACTION,
    val_of_rest: float = VAL_FRACTION_OF_REST,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split each group into exact sizes, adding ``split``, ``n_train``, ``n_val`` and ``n_test``.

    Rows are ordered by a seeded hash of ``key``, which must uniquely identify a row. The result is therefore
    independent of input order and of other groups.
    """
    key_hash = seeded_hash(seed, *key)
    running_count = {"_place": RunningAggregate(F.sum, F.lit(1))}
    ranked = add_running_aggregates(
        df,
        running_count,
        by=by,
        block=F.shiftright(key_hash, 64 - _BLOCK_BITS),
        order=[key_hash, *key],
        totals=True,
    )
    split = F.expr(
        "CASE WHEN _place <= n_train THEN 'train' WHEN _place <= n_train + n_val THEN 'val' ELSE 'test' END"
    )
    sizes = target_split_sizes(F.col("_place_total"), train, val_of_rest)
    return ranked.withColumns(sizes).select(*df.columns, split.alias("split"), *sizes)


def split_by_hash(
    df: DataFrame,
    key: str,
    train: float = TRAIN_FRACTION,
    val_of_rest: float = VAL_FRACTION_OF_REST,
    seed: int = SEED,
) -> DataFrame:
    """Assign a ``split`` from a seeded hash of ``key``. Sizes are approximate, but assignments are stable as data changes."""
    random_value = uniform(seeded_hash(seed, key), "split")
    split = (
        F.when(random_value < train, "train")
        .when(random_value < train + (1 - train) * val_of_rest, "val")
        .otherwise("test")
    )
    return df.withColumn("split", split)


def split_sizes(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each group's rows per split as ``n_train``, ``n_val`` and ``n_test``."""
    return df.groupBy(*by).agg(
        *(F.count_if(F.col("split") == name).alias(f"n_{name}") for name in SPLITS)
    )
