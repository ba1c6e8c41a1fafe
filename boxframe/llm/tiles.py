"""Tiled all-pairs comparison within buckets that may be far too large for a single task.

Each bucket is split into parts of bounded size, and each pair of parts forms a tile. Tiles are distributed across all
tasks and compared as arrays, so pairs are only materialized as rows if the comparator emits them.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.functions.numbers import ceil_div
from boxframe.llm.texts import to_record_batch, iter_sorted_groups
from boxframe.operators.skew import repartition_by_hash
from boxframe.tasks import Batches, map_batches, merge_batches

_TILE_KEYS = ("bucket", "low_part", "high_part")
_TILES_PER_BATCH = 64

TileComparator = Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], Sequence]


def compare_in_tiles(
    members: DataFrame, compare: TileComparator, outputs: str, part_rows: int
) -> DataFrame:
    """Compare each pair of rows in a bucket exactly once, skipping pairs where both rows are ``settled``.

    ``members`` must have ``id``, ``bucket``, the ``settled`` flag, the per-bucket counts ``n_open`` and ``n_settled``,
    and any columns that ``compare`` needs. ``compare`` receives two batches of up to about ``part_rows`` rows and a
    boolean mask of the pairs to compare, and returns the columns of the DDL schema ``outputs``.
    """
    schema = StructType.fromDDL(outputs)
    arrow_schema = to_arrow_schema(schema)
    n_open_parts = ceil_div(F.col("n_open"), part_rows)
    n_settled_parts = ceil_div(F.col("n_settled"), part_rows)
    id_hash = F.xxhash64("id")
    is_settled = F.col("settled")
    part = F.when(
        is_settled, n_open_parts + F.pmod(id_hash, n_settled_parts)
    ).otherwise(F.pmod(id_hash, n_open_parts))
    n_replicas = F.when(is_settled, n_open_parts).otherwise(
        n_open_parts + n_settled_parts
    )
    tiled_df = (
        members.where("n_open > 0")
        .select(
            "*",
            part.alias("part"),
            F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias("partner"),
        )
        .withColumns(
            {
                "low_part": F.least("part", "partner"),
                "high_part": F.greatest("part", "partner"),
            }
        )
        .drop("partner", "settled", "n_open", "n_settled")
    )

    def compare_partition(batches: Batches) -> Batches:
        return merge_batches(
            (
                to_record_batch(compare(*tile), arrow_schema)
                for tile in _iter_tiles(batches)
            ),
            _TILES_PER_BATCH,
        )

    return map_batches(
        repartition_by_hash(tiled_df, *_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "part", "id"
        ),
        compare_partition,
        schema,
    )


def _iter_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]]:
    for (_, low_part, high_part), tile in iter_sorted_groups(batches, _TILE_KEYS):
        n_low = np.count_nonzero(tile["part"].to_numpy() == low_part)
        if low_part == high_part:
            if n_low > 1:
                yield tile, tile, np.tri(n_low, k=-1, dtype=bool)
        elif 0 < n_low < len(tile):
            yield tile[:n_low], tile[n_low:], np.ones((n_low, len(tile) - n_low), bool)
