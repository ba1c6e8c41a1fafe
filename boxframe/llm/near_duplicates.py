"""Near-duplicate detection using one-permutation MinHash and hub-and-spoke candidate pairs."""

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm import minhash
from boxframe.llm.components import connected_components, with_component
from boxframe.llm.tables import temp_column_name
from boxframe.llm.texts import map_texts, sanitize_text
from boxframe.llm.tiles import compare_in_tiles
from boxframe.llm.words import hash_words, tokenize_on_whitespace
from boxframe.operators.bloom import semi_join
from boxframe.operators.skew import skew_join, top_k
from boxframe.tasks import flat_map
from boxframe.workspace import materialize


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    part_rows: int = 1000,
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``kept``. Texts are tokenized on ASCII whitespace, and only ASCII letters are lowercased.

    Documents with identical shingle sets are deduplicated first. Members of each MinHash bucket are then compared
    only with the bucket's hub, so the number of candidate pairs is linear in the bucket size. If a bucket still spans
    multiple components, members with too many unique shingles are pruned and the remaining pairs are filtered in
    tiles of ``part_rows`` rows. Neither step introduces false negatives. Every match is verified against the full
    texts, and a pair exactly at the threshold is missed with probability ``miss_rate``.

    A text shorter than ``shingle_words`` words forms a single shingle. Null or blank texts have no shingles and never
    match. Long texts are not truncated. Rows with a null id are dropped. Rows with the same id are treated as one
    document, which matches if any of its texts does and reports the size of its largest shingle set. Other columns
    are ignored.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("threshold must lie between 0.5 and 1")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter(
        "id IS NOT NULL"
    )
    sketches = materialize(
        _compute_sketches(
            docs, minhash.OnePermutationHasher(threshold, miss_rate), shingle_words
        ),
        "sketches",
    )
    unique_sketches = _deduplicate_sketches(sketches)
    exact_pairs = skew_join(
        sketches.select("id", "digest"),
        unique_sketches.selectExpr("digest", "id AS other"),
        ["digest"],
        "inner",
    )

    members = _assign_bucket_hubs(unique_sketches)
    texts = materialize(
        semi_join(docs, members, ["id"]).select(
            "id", sanitize_text().cast("binary").alias("text")
        ),
        "texts",
    )
    hub_pairs = members.filter("id != hub").selectExpr("id", "hub AS other").distinct()
    components = connected_components(
        exact_pairs.drop("digest").union(
            _verify_pairs(hub_pairs, texts, min_jaccard, shingle_words)
        )
    )

    unresolved = _find_multi_component_buckets(
        _label_spoke_components(members, components)
    )
    unresolved = _prune_large_buckets(
        unresolved,
        unique_sketches,
        texts,
        min_jaccard,
        shingle_words,
        crowd=part_rows // 8,
    )
    remaining_pairs = materialize(
        _find_remaining_candidates(unresolved, unique_sketches, min_jaccard, part_rows),
        "pairs",
    )
    if remaining_pairs.count():
        components = connected_components(
            components.union(
                _verify_pairs(remaining_pairs, texts, min_jaccard, shingle_words)
            )
        )

    shingle_counts = sketches.groupBy(F.col("id").alias("doc_id")).agg(
        F.max("n_shingles").alias("n_shingles")
    )
    return with_component(shingle_counts, components, "doc_id").withColumn(
        "kept", F.expr("doc_id = component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per group found by ``group_near_duplicates``, preserving all columns.

    If several rows share the kept id, the one whose text sorts last is kept. Rows with a null id are dropped.
    """
    kept_ids = (
        group_near_duplicates(docs, threshold, shingle_words)
        .filter("kept")
        .select("doc_id")
    )
    rank_col = temp_column_name()
    return (
        top_k(docs, 1, ["doc_id"], [F.desc("text")], rank_col)
        .drop(rank_col)
        .join(kept_ids, "doc_id", "left_semi")
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = tokenize_on_whitespace(texts)
    return [
        minhash.shingle_set(hashes, width)
        for hashes in words.by_text(hash_words(words.values))
    ]


def _compute_sketches(
    docs: DataFrame, hasher: minhash.OnePermutationHasher, width: int
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Iterator:
        shingle_sets = _build_shingle_sets(batch["text"], width)
        yield batch["id"]
        for sketch_fn in (
            len,
            xxhash.xxh3_128_digest,
            hasher.buckets,
            minhash.parity_bitmap,
        ):
            yield [sketch_fn(shingles) for shingles in shingle_sets]

    return map_texts(
        docs,
        sketch_batch,
        "id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>, bitmap BINARY",
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    aggs = (F.first(name).alias(name) for name in ("n_shingles", "buckets", "bitmap"))
    return materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *aggs),
        "sets",
    )


def _assign_bucket_hubs(sketches: DataFrame) -> DataFrame:
    """Return ``id``, ``bucket`` and ``hub`` for every member of a bucket with at least two members.

    The hub is the member with the largest total size across its shared buckets. Among edited copies this is the
    original, which most copies match even when they are not similar enough to each other.
    """
    members = sketches.select("id", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    collisions = materialize(
        skew_join(members, bucket_sizes, ["bucket"], "inner"), "buckets"
    )
    scored = collisions.join(
        collisions.groupBy("id").agg(F.sum("count").alias("company")), "id"
    )
    hubs = scored.groupBy("bucket").agg(
        F.min_by("id", F.struct(-F.col("company"), "id")).alias("hub")
    )
    return materialize(skew_join(collisions.drop("count"), hubs, ["bucket"]), "stars")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, min_jaccard: Fraction, width: int
) -> DataFrame:
    """Keep the (``id``, ``other``) pairs whose exact Jaccard similarity, on unhashed shingles, meets the threshold."""

    def verify_pair(text: bytes, other_text: bytes, other_id: int) -> Iterator[tuple]:
        other_shingles = _get_shingles(other_text, width)
        shingles = _get_shingles(text, width)
        n_shared = len(shingles & other_shingles)
        if n_shared and n_shared >= min_jaccard * (
            len(shingles) + len(other_shingles) - n_shared
        ):
            yield (other_id,)

    with_text = skew_join(pairs, texts, ["id"], "inner")
    with_both_texts = skew_join(
        with_text, texts.toDF("other", "other_text"), ["other"], "inner"
    )
    return flat_map(
        with_both_texts,
        verify_pair,
        ["text", "other_text", "other"],
        "other BIGINT",
        keep=["id"],
    )


@functools.lru_cache(maxsize=2)
def _get_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return a text's word shingles. Cached because pairs with the same hub tend to be processed consecutively."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _label_spoke_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return each spoke (non-hub member) with its ``component``, marked ``settled`` if that is also its hub's."""
    spokes = with_component(members.filter("id != hub"), components, "id", "component")
    spokes = with_component(spokes, components, "hub", "of_hub")
    return materialize(
        spokes.selectExpr("bucket", "id", "component", "component = of_hub AS settled"),
        "spokes",
    )


def _find_multi_component_buckets(spokes: DataFrame) -> DataFrame:
    """Keep buckets whose spokes span multiple components, adding per-bucket ``n_open`` and ``n_settled`` counts."""
    bucket_stats = spokes.groupBy("bucket").agg(
        F.count_if(~F.col("settled")).alias("n_open"),
        F.count_if("settled").alias("n_settled"),
        (F.min("component") < F.max("component")).alias("divided"),
    )
    return materialize(
        skew_join(
            spokes, bucket_stats.filter("divided").drop("divided"), ["bucket"], "inner"
        ),
        "divided",
    )


def _prune_large_buckets(
    unresolved: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    min_jaccard: Fraction,
    width: int,
    crowd: int,
) -> DataFrame:
    """Prune buckets with more than ``crowd`` members outside the hub's component, e.g. due to shared boilerplate.

    A shingle that occurs in only one text across these buckets cannot be part of any intersection. A member is
    dropped if its remaining shingles cannot reach ``min_jaccard`` even against the bucket's smallest set. This takes
    linear time, whereas filtering all pairs is quadratic.
    """
    is_large = F.col("n_open") > crowd
    large_buckets = unresolved.filter(is_large)
    if not large_buckets.count():
        return unresolved

    def explode_shingles(batch: pa.RecordBatch) -> list:
        shingle_sets = _build_shingle_sets(batch["text"], width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        return [
            np.repeat(batch["id"].to_numpy(), sizes),
            np.repeat(sizes, sizes),
            np.concatenate(shingle_sets).view(np.int64),
        ]

    member_texts = texts.join(large_buckets, "id", "left_semi")
    by_shingle = map_texts(
        member_texts, explode_shingles, "id BIGINT, size BIGINT, shingle BIGINT"
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        F.count("*").alias("n_holders"),
        F.min("id").alias("id"),
        F.min("size").alias("size"),
    )
    max_overlaps = (
        by_shingle.filter("n_holders = 1")
        .groupBy("id", "size")
        .agg(F.expr("size - count(*)").alias("shareable"))
    )
    with_size = large_buckets.join(
        sketches.selectExpr("id", "n_shingles AS size"), "id"
    )
    min_sizes = with_size.groupBy("bucket").agg(F.min("size").alias("smallest"))
    min_union = F.expr("size + greatest(smallest - shareable, 0)")
    is_below_threshold = (
        F.col("shareable") * min_jaccard.denominator < min_union * min_jaccard.numerator
    )
    with_bounds = skew_join(
        with_size.join(max_overlaps, ["id", "size"], "left"), min_sizes, ["bucket"]
    )
    candidates = with_bounds.filter(~is_below_threshold.eqNullSafe(True))
    spokes = unresolved.filter(~is_large).drop("n_open", "n_settled")
    return _find_multi_component_buckets(
        materialize(spokes.union(candidates.select(*spokes.columns)), "spokes")
    )


def _find_remaining_candidates(
    unresolved: DataFrame, sketches: DataFrame, min_jaccard: Fraction, part_rows: int
) -> DataFrame:
    """Return the pairs in the same bucket but different components that pass the size and bitmap filters."""
    members = unresolved.join(sketches.select("id", "n_shingles", "bitmap"), "id")

    def filter_pairs(
        left: pa.RecordBatch, right: pa.RecordBatch, mask: np.ndarray
    ) -> list[np.ndarray]:
        left_sizes = left["n_shingles"].to_numpy()[:, None]
        right_sizes = right["n_shingles"].to_numpy()
        max_diff = (
            (left_sizes + right_sizes)
            * (min_jaccard.denominator - min_jaccard.numerator)
            // (min_jaccard.denominator + min_jaccard.numerator)
        )
        mask &= left["component"].to_numpy()[:, None] != right["component"].to_numpy()
        mask &= abs(left_sizes - right_sizes) <= max_diff
        mask &= (
            minhash.symmetric_difference_lower_bounds(
                left["bitmap"].to_pylist(), right["bitmap"].to_pylist(), mask
            )
            <= max_diff
        )
        rows, columns = np.nonzero(mask)
        left_ids = left["id"].to_numpy()[rows]
        right_ids = right["id"].to_numpy()[columns]
        return [np.maximum(left_ids, right_ids), np.minimum(left_ids, right_ids)]

    return compare_in_tiles(
        members, filter_pairs, "id BIGINT, other BIGINT", part_rows
    ).distinct()
