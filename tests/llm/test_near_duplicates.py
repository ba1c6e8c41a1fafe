import itertools
import random

import numpy as np
import pytest

from boxframe.llm import minhash, near_duplicates
from boxframe.llm.components import connected_components
from boxframe.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    documents,
    edited,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_near_duplicates(rows, threshold_pct):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (left, right)
        for left, right in itertools.combinations(shingle_sets, 2)
        if shingle_sets[left]
        and 100 * len(shingle_sets[left] & shingle_sets[right])
        >= threshold_pct * len(shingle_sets[left] | shingle_sets[right])
    ]
    return [
        (node, len(shingle_sets[node]), root, node == root)
        for node, root in find_connected_components(shingle_sets, edges).items()
    ]


def test_groups_match_brute_force_with_many_edited_copies(spark):
    rng = random.Random(0)
    original = generate_text(0, 150)
    variants = [
        edited(original, *rng.sample(range(150), rng.randint(1, 4))) for _ in range(150)
    ]
    edited_variants = [edited(text, rng.randrange(150)) for text in variants[:60]]
    words = generate_text(1, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 100]) for start in range(0, 300, 6)
    ]
    texts = [
        *variants,
        *edited_variants,
        *sliding_windows,
        *[original] * 40,
        *(generate_text(seed, 60) for seed in range(2, 40)),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), 0.85, part_rows=16),
        brute_force_near_duplicates(rows, 85),
    )


def test_finds_duplicates_among_templated_pages_without_comparing_all_pairs(
    spark, monkeypatch
):
    template, compared_ids = generate_text(0, 100), []
    texts = [f"{template} {generate_text(n + 1, 20)}" for n in range(400)]
    rows = list(enumerate([*texts, *(edited(text, 119) for text in texts[:10])]))

    def spy_compare_in_tiles(members, *args, compare=near_duplicates.compare_in_tiles):
        compared_ids.extend(members.select("id").distinct().collect())
        return compare(members, *args)

    monkeypatch.setattr(near_duplicates, "compare_in_tiles", spy_compare_in_tiles)
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), part_rows=8),
        brute_force_near_duplicates(rows, 80),
    )
    assert len(compared_ids) <= 20


def test_handles_edge_case_rows_and_exact_threshold(spark):
    words = generate_text(0, 24).split()
    long_text = generate_text(1, 300_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "a b",
        "A\x0bB ",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "x " * 50_000,
        "x " * 5,
    ]
    texts += [
        " ".join(words),
        " ".join(words[:21]),
        " ".join(words[4:]),
        long_text,
        edited(long_text, 299_999),
    ]
    rows = [
        *enumerate(texts),
        (4, "a b"),
        (None, "a b"),
        (-(2**63), "far apart"),
        (2**63 - 1, "far apart"),
    ]
    result = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), 0.85
    )
    assert_same_rows(result, brute_force_near_duplicates(rows, 85))


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(0, 100)
    rows = [
        *[(2, text, "en")] * 2,
        (5, edited(text, 50), "de"),
        (7, None, None),
        (8, "a", "x"),
        (8, "b", "y"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, "no id")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang"), [rows[0], rows[3], rows[5]]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_signature_agreement_estimates_jaccard_similarity(size):
    hasher = minhash.OnePermutationHasher(0.8, 1e-5)
    rng = np.random.default_rng(0)
    agreement_rates = []
    for values in rng.integers(0, 2**64, (300, size), np.uint64):
        left = np.sort(values[size // 10 :])
        right = np.sort(values[: -size // 10])
        agreement_rates.append(
            np.mean(hasher.signature(left) == hasher.signature(right))
        )
        assert (hasher.buckets(left) == hasher.buckets(right)).any()
    assert np.mean(agreement_rates) == pytest.approx(0.8, abs=0.01)


def test_bitmaps_give_tight_lower_bound_on_symmetric_difference():
    values = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    sizes = np.arange(150, 200, 7)
    bitmaps = [minhash.parity_bitmap(values[:size]) for size in sizes]
    bounds = minhash.symmetric_difference_lower_bounds(
        bitmaps, bitmaps, np.ones((len(sizes), len(sizes)), bool)
    )
    differences = abs(sizes[:, None] - sizes)
    assert len(set(map(len, bitmaps))) == 2
    assert (bounds <= differences).all() and bounds.sum() > 0.9 * differences.sum()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [*itertools.pairwise(range(200)), *itertools.pairwise(shuffled_nodes)]
    edges += [(2999, leaf) for leaf in range(2000, 2999)]
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(250)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    assert_same_rows(
        result, [(node, root) for node, root in roots.items() if node != root]
    )
