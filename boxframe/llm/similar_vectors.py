"""Near-duplicate detection for embeddings, using spherical-cap filters as join keys."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boxframe.llm.cap_filters import SKETCH_BITS, CapFilters, normalize_vectors
from boxframe.llm.components import connected_components, with_component
from boxframe.llm.texts import to_record_batch
from boxframe.llm.tiles import compare_in_tiles
from boxframe.operators.skew import get_latest_records, skew_join
from boxframe.tasks import Batches, map_batches
from boxframe.workspace import materialize

_DECODE_BATCH_SIZE = 2000


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-3,
    bucket_rows: int = 256,
    part_rows: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold`` and group them into components.

    Returns one row per ``vec_id`` with ``n_links`` (the number of direct neighbours), ``component_id`` (the smallest
    id in its connected component) and ``kept``. There are no false positives. A pair exactly at the threshold is
    missed with a probability of about ``miss_rate``, which drops quickly for more similar pairs.

    Identical vectors are deduplicated first. Filters are sized so that each matches about ``bucket_rows`` vectors.
    Each bucket is screened using compact sketches, so full vectors are shuffled only for likely matches. Screening
    and verification both run in tiles of ``part_rows``. Verification returns counts and a spanning forest per tile;
    pairs are never emitted as rows.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked. Vectors of
    different lengths are never linked to each other. Rows with a null id are dropped, and duplicate ids resolve to
    the greatest vector. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")
    input_df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_vector = F.when(
        is_finite & F.exists("vector", lambda value: value != 0), F.col("vector")
    )
    deduplicated_df = get_latest_records(
        input_df.dropna(subset="vec_id"), ["vec_id"], ["vector"]
    )
    cleaned_df = materialize(deduplicated_df.withColumn("vector", valid_vector), "rows")

    n_vectors, dimensions = cleaned_df.agg(
        F.count("vector"), F.max(F.array_size("vector"))
    ).first()
    filters = CapFilters(
        dimensions or 1, bucket_rows / max(n_vectors, 1), threshold, miss_rate, seed
    )
    distinct_df = (
        cleaned_df.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("n_copies"))
    )
    vectors_df = materialize(_decode(distinct_df, filters), "vectors")
    candidates_df = materialize(
        _screen_candidates(vectors_df, filters.sketch_radius, part_rows), "suspects"
    )
    links_df = materialize(
        _verify_candidates(candidates_df, vectors_df, threshold, part_rows), "links"
    )

    degrees_df = links_df.groupBy("id").agg(F.sum("n_links").alias("n_others"))
    duplicates_df = vectors_df.select("id", "vector", "n_copies").join(
        degrees_df, "id", "left"
    )
    duplicates_df = duplicates_df.where("n_copies > 1 OR n_others > 0")
    duplicates_df = with_component(
        duplicates_df, connected_components(links_df.select("id", "root")), "id"
    )
    return skew_join(cleaned_df, duplicates_df, ["vector"]).selectExpr(
        "vec_id",
        "coalesce(n_copies - 1, 0) + coalesce(n_others, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) = vec_id AS kept",
    )


def _decode(distinct_df: DataFrame, filters: CapFilters) -> DataFrame:
    filters_bc = distinct_df.sparkSession.sparkContext.broadcast(filters)
    schema = StructType(
        [
            *distinct_df.schema,
            *StructType.fromDDL("filters ARRAY<BIGINT>, sketch BINARY"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                unit_vectors = normalize_vectors(
                    _to_matrix(chunk["vector"], filters_bc.value.dimensions)
                ).astype(np.float32)
                yield to_record_batch(
                    [
                        *chunk.columns,
                        filters_bc.value.decode(unit_vectors),
                        filters_bc.value.sketch(unit_vectors),
                    ],
                    arrow_schema,
                )

    return map_batches(distinct_df, decode_batches, schema)


def _with_bucket_sizes(members_df: DataFrame, part_rows: int) -> DataFrame:
    """Add bucket sizes. Only the few buckets larger than one part need an exact size, which keeps the join small."""
    large_buckets_df = (
        members_df.groupBy("bucket")
        .agg(F.count("*").alias("n_open"))
        .where(F.col("n_open") > part_rows)
    )
    sized_df = skew_join(
        members_df, materialize(large_buckets_df, "crowded"), ["bucket"]
    ).fillna(1, "n_open")
    return sized_df.withColumns({"settled": F.lit(False), "n_settled": F.lit(0)})


def _screen_candidates(
    vectors_df: DataFrame, radius: float, part_rows: int
) -> DataFrame:
    """Return each ``id`` with the ``buckets`` where another sketch is within Hamming distance ``radius`` of its own."""

    def screen_tile(
        left: pa.RecordBatch, right: pa.RecordBatch, pair_mask: np.ndarray
    ) -> Sequence[pa.Array]:
        is_close = pair_mask & (
            _unpack_signs(left["sketch"]) @ _unpack_signs(right["sketch"]).T
            >= SKETCH_BITS - 2 * radius
        )
        candidates = pa.concat_batches(
            [left.filter(is_close.any(axis=1)), right.filter(is_close.any(axis=0))]
        )
        return candidates["id"], candidates["bucket"]

    members_df = _with_bucket_sizes(
        vectors_df.select("id", "sketch", F.explode("filters").alias("bucket")),
        part_rows,
    )
    candidates_df = compare_in_tiles(
        members_df, screen_tile, "id BIGINT, bucket BIGINT", part_rows
    )
    return candidates_df.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))


def _verify_candidates(
    candidates_df: DataFrame, vectors_df: DataFrame, threshold: float, part_rows: int
) -> DataFrame:
    """Return a row per tile and linked ``id``, with its ``n_links`` and ``root`` (smallest reachable id) in that tile.

    To avoid double counting, a pair is counted only under the first filter that both vectors pass.
    """

    def verify_tile(
        left: pa.RecordBatch, right: pa.RecordBatch, pair_mask: np.ndarray
    ) -> Sequence[np.ndarray]:
        tile = pa.concat_batches([left, right])
        n_left = len(left)
        lengths = tile["vector"].value_lengths().to_numpy()
        unit_vectors = normalize_vectors(_to_matrix(tile["vector"], lengths.max()))
        earlier_mask = _earlier_filter_mask(tile)
        pair_mask &= (lengths[:n_left, None] == lengths[n_left:]) & (
            earlier_mask[:n_left] @ earlier_mask[n_left:].T == 0
        )
        adjacency = pair_mask & (
            unit_vectors[:n_left] @ unit_vectors[n_left:].T >= threshold
        )

        ids = tile["id"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        n_links = np.concatenate(
            [adjacency @ n_copies[n_left:], n_copies[:n_left] @ adjacency]
        )
        rows, columns = np.nonzero(adjacency)
        return [
            values[n_links > 0]
            for values in (
                ids,
                n_links,
                _find_component_roots(ids, rows, columns + n_left),
            )
        ]

    members_df = (
        vectors_df.drop("sketch")
        .join(candidates_df, "id")
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )
    output_schema = "id BIGINT, n_links BIGINT, root BIGINT"
    return compare_in_tiles(
        _with_bucket_sizes(members_df, part_rows), verify_tile, output_schema, part_rows
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _unpack_signs(sketches: pa.Array) -> np.ndarray:
    bits = np.unpackbits(
        np.frombuffer(b"".join(sketches.to_numpy(zero_copy_only=False)), np.uint8)
    )
    return bits.reshape(-1, SKETCH_BITS).astype(np.float32) * 2 - 1


def _earlier_filter_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a row-by-filter indicator matrix for the filters that precede the tile's bucket."""
    filters = tile["filters"].flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(tile)), tile["filters"].value_lengths().to_numpy()
    )
    is_earlier = filters < tile["bucket"][0].as_py()
    unique_filters, column_indices = np.unique(filters[is_earlier], return_inverse=True)
    mask = np.zeros((len(tile), len(unique_filters)), np.float32)
    mask[row_indices[is_earlier], column_indices] = 1
    return mask


def _find_component_roots(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each id's connected component. Edges ``src`` and ``dst`` are indices into ``ids``."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    parents = np.arange(len(unique_ids))
    src = nodes[src]
    dst = nodes[dst]
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return unique_ids[parents[nodes]]
