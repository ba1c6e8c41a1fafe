import itertools
import math

import numpy as np
import pytest

from boxframe.llm.cap_filters import CapFilters, normalize_vectors
from boxframe.llm.similar_vectors import group_similar_vectors
from tests.llm.corpus import find_connected_components, table, with_conflicting_columns
from tests.support.tables import assert_same_rows


def make_vectors_with_similarity(unit_vectors, cosine, rng):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decode_returns_exactly_the_directions_above_cap_threshold():
    filters = CapFilters(32, 1 / 27_000, 0.9, 0.3, seed=0)
    directions = np.array(
        [
            sum(codewords)
            for code in filters.codes
            for codewords in itertools.product(*code.swapaxes(1, 2))
        ]
    )
    unit_vectors = normalize_vectors(
        np.random.default_rng(0).standard_normal((50, 32))
    ).astype(np.float32)
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-5)
    assert [filter_ids.tolist() for filter_ids in filters.decode(unit_vectors)] == [
        np.flatnonzero(directions @ vector >= filters.height).tolist()
        for vector in unit_vectors
    ]


@pytest.mark.parametrize("pass_rate", [1, 1e-3, 1e-7])
def test_pairs_at_similarity_threshold_share_a_filter_across_pass_rates(pass_rate):
    filters = CapFilters(64, pass_rate, 0.9, 1e-3, seed=0)
    rng = np.random.default_rng(1)
    unit_vectors = normalize_vectors(rng.standard_normal((2000, 64)))
    pairs = zip(
        filters.decode(unit_vectors),
        filters.decode(make_vectors_with_similarity(unit_vectors, 0.9, rng)),
    )
    assert np.mean([not set(left).isdisjoint(right) for left, right in pairs]) > 0.99


def test_neighbor_counts_and_groups_match_brute_force_with_one_large_cluster(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.standard_normal((500, 64)))
    cluster = make_vectors_with_similarity(base_vectors[[0] * 400], 0.98, rng)
    above_threshold = make_vectors_with_similarity(base_vectors[1:150], 0.94, rng)
    below_threshold = make_vectors_with_similarity(base_vectors[150:250], 0.895, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                cluster[[0] * 30],
                7 * above_threshold,
                below_threshold,
            ]
        )
    ).astype(np.float32)

    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in roots.items()
    ]
    embeddings = table(
        spark,
        "embeddings",
        [(n, vector.tolist(), n % 3) for n, vector in enumerate(vectors)],
    )
    assert_same_rows(group_similar_vectors(embeddings, part_rows=100), expected)


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [3e38, 3e38]),
        (22, [1e-40, 1e-40]),
    ]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [1.0, 1.0])]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, 24]]
    result = group_similar_vectors(
        with_conflicting_columns(table(spark, "embeddings", rows))
    )
    assert_same_rows(
        result,
        [
            *expected_singletons,
            (20, 2, 20, True),
            (21, 2, 20, False),
            (22, 2, 20, False),
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_similar_vectors(table(spark, "embeddings", [])).collect() == []
