import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boxframe.llm import compact_windows
from boxframe.llm.passages import remove_passages, find_repeated_passages
from boxframe.workspace import materialize
from tests.llm.corpus import documents, edited, generate_text, with_conflicting_columns
from tests.support.tables import assert_same_rows, load


def get_covered_words(spark, rows):
    covered = defaultdict(set)
    for passage in find_repeated_passages(documents(spark, rows)).collect():
        assert passage.source_id < passage.doc_id and passage.end - passage.start >= 50
        covered[passage.doc_id].update(range(passage.start, passage.end))
    return covered


def find_words_in_repeated_ngrams(rows, length):
    """Return each document's word positions covered by a ``length``-word n-gram seen in an earlier document."""
    seen, repeated = set(), {}
    for doc_id, text in sorted(rows):
        words = text.encode().lower().split()
        ngram_hashes = [
            hash(tuple(words[start : start + length]))
            for start in range(len(words) - length + 1)
        ]
        repeated[doc_id] = {
            start + n
            for start, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen
            for n in range(length)
        }
        seen.update(ngram_hashes)
    return repeated


def assert_complete_and_sound(spark, rows):
    covered, verbatim, shared = get_covered_words(spark, rows), *(
        find_words_in_repeated_ngrams(rows, n) for n in (50, 5)
    )
    assert any(verbatim.values())
    for doc_id, _ in rows:
        assert verbatim[doc_id] <= covered[doc_id]
        assert len(covered[doc_id] - shared[doc_id]) <= 0.05 * len(covered[doc_id])


@given(
    st.lists(st.lists(st.integers(0, 6), max_size=30), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_compact_windows_map_each_span_to_its_leftmost_minimum_once(texts, width):
    hashes = np.array(sum(texts, []), np.uint64)
    offsets = np.cumsum([0, *map(len, texts)])
    windows = compact_windows.compact_windows(
        hashes, offsets[:-1], offsets[1:], width
    ).T.tolist()
    starts = [
        start
        for left, right in zip(offsets, offsets[1:])
        for start in range(left, right - width + 1)
    ]
    assert sorted(
        (start, min_index)
        for min_index, first, last in windows
        for start in range(first, last + 1)
    ) == [(start, start + hashes[start : start + width].argmin()) for start in starts]


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20))), st.integers(1, 4))
def test_interval_join_finds_positions_with_minimum_overlap_depth(intervals, depth):
    overlaps = compact_windows.overlaps(
        *np.array(intervals, int).reshape(-1, 2).T, depth
    )
    expected = [
        position
        for position in range(21)
        if sum(first <= position <= last for first, last in intervals) >= depth
    ]
    assert compact_windows.expand_intervals(overlaps).tolist() == expected
    valid_intervals = np.array(
        [(first, last) for first, last in intervals if first <= last], int
    ).reshape(-1, 2)
    assert compact_windows.has_overlap_depth(*valid_intervals.T, depth) == bool(
        expected
    )


def test_finds_all_verbatim_repeats_in_sample_data(spark, sample_dir):
    assert_complete_and_sound(
        spark, [(doc["doc_id"], doc["text"]) for doc in load(sample_dir, "documents")]
    )


def test_finds_all_verbatim_repeats_despite_partial_copies_and_repeated_lines(spark):
    rng = random.Random(0)
    words = generate_text(0, 600).split()
    lines = [generate_text(-n - 1, rng.randint(1, 30)) for n in range(12)]

    def sample_excerpt(size):
        start = rng.randrange(len(words) - size)
        return " ".join(words[start : start + size])

    texts = [
        f"{generate_text(n + 100, 50)} {sample_excerpt(10 + n // 2)} {generate_text(n + 400, 50)}"
        for n in range(160)
    ]
    texts += ["\n".join(rng.choices(lines, k=12)) for _ in range(100)]
    assert_complete_and_sound(spark, list(enumerate(texts)))


def test_finds_passage_composed_of_lines_repeated_in_source_document(spark):
    lines = [generate_text(n, 20) for n in range(4)]
    passage = " ".join(lines[n] for n in (2, 0, 3, 1, 0))
    repetitive_text = " ".join([generate_text(9, 7)] * 200)
    rows = [
        (1, " ".join([*lines, *lines[::-1], passage])),
        (2, f"{generate_text(5, 30)} {passage} {repetitive_text}"),
    ]
    assert get_covered_words(spark, rows) == {2: set(range(30, 130))}


def test_finds_lightly_edited_passages_but_not_short_or_heavily_edited_ones(spark):
    passages = [generate_text(n, 200) for n in range(44)]
    copies = [edited(text, 40, 100, 160) for text in passages[:20]]
    copies += [
        " ".join([*text.split()[:45], "inserted", *text.split()[45:90]])
        for text in passages[20:40]
    ]
    copies += [
        edited(passages[40], *range(0, 200, 15)),
        *(" ".join(text.split()[:49]) for text in passages[41:]),
    ]
    rows = [
        *enumerate(passages),
        *(
            (100 + n, f"{generate_text(-n - 100, 10)} {copy} end")
            for n, copy in enumerate(copies)
        ),
    ]
    covered = get_covered_words(spark, rows)
    assert set(covered) == set(range(100, 140))
    expected = {
        100 + n: set(range(10, 10 + len(copy.split())))
        for n, copy in enumerate(copies[:40])
    }
    assert all(covered[doc_id] <= expected[doc_id] for doc_id in covered)
    assert sum(map(len, covered.values())) >= 0.99 * sum(map(len, expected.values()))


def test_finds_edited_copies_despite_earlier_excerpts_of_source(spark):
    def get_window_shingles(text):
        words = text.split()
        shingles = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        return [
            set(shingles[start : start + 46]) for start in range(len(shingles) - 45)
        ]

    rows, expected = [], {}
    # The excerpts and perturbed copies are synthetic test data.
    for n in range(40):
        words, first_id = generate_text(n, 70).split(), 100 * n
        excerpts = [" ".join(words[start : start + 40]) for start in range(0, 31, 5)]
        earlier_texts = [
            f"{generate_text(f'{n} {k}', 9)} {text} {generate_text(f'{k}-{n}', 9)}"
            for k, text in enumerate(excerpts)
        ]
        earlier_texts.append(" ".join(words))
        replacement = [
            ["replaced", words[36]],
            ["inserted", *words[35:37]],
            [words[36]],
        ][n % 3]
        copy = [*words[:35], *replacement, *words[37:]]
        text = " ".join([generate_text(-n - 100, 10), *copy, "end"])
        copy_windows = get_window_shingles(text)
        is_similar = [
            any(
                len(a & b) >= 0.8 * len(a | b)
                for a in get_window_shingles(other)
                for b in copy_windows
            )
            for other in earlier_texts
        ]
        assert is_similar == [False] * len(excerpts) + [True]
        rows += enumerate([*earlier_texts, text], first_id)
        expected[first_id + len(earlier_texts)] = set(range(10, 10 + len(copy)))
    covered = get_covered_words(spark, rows)
    assert len(covered) == len(expected)
    assert covered == expected


@pytest.mark.parametrize("n_words", [49, 50, 51, 52])
def test_finds_min_length_passage_with_one_interior_edit_despite_earlier_excerpts(
    spark, n_words
):
    rows, expected = [], {}
    # The excerpts and perturbed copies are synthetic test data.
    for position in range(5, 45):
        words = generate_text(position, n_words).split()
        first_id = 10 * position
        replacement = ["edited"] if n_words <= 50 else []
        copy = [
            *words[:position],
            *replacement,
            *words[position + len(replacement) - 50 :],
        ]
        texts = [
            words[:40] + generate_text(-position, 20).split(),
            generate_text(position + 100, 20).split() + words[-40:],
            words,
            copy,
        ]
        rows += enumerate(map(" ".join, texts), first_id)
        expected[first_id + 3] = set(range(50))
    assert get_covered_words(spark, rows) == expected


def test_avoids_pairwise_comparison_of_texts_sharing_only_two_short_phrases(
    spark, monkeypatch
):
    alignment_counts = []

    def spy_materialize(df, purpose):
        materialized_df = materialize(df, purpose)
        if "alignments" in materialized_df.columns:
            alignment_counts.append(
                materialized_df.selectExpr("explode(alignments)").count()
            )
        return materialized_df

    monkeypatch.setattr("boxframe.llm.passages.materialize", spy_materialize)
    rows = [
        (n, f"{generate_text(-1, 12)} {generate_text(n, 30)} {generate_text(-2, 12)}")
        for n in range(200)
    ]
    assert get_covered_words(spark, rows) == {}
    assert alignment_counts and sum(alignment_counts) <= 2 * len(rows)


def test_removes_passages_from_edge_case_rows_and_keeps_first_occurrence(spark):
    passage = generate_text(0, 50)
    long_text = generate_text(1, 60_000)
    repetitive_text = "la " * 20_000
    rows = [
        (1, f"{long_text} {passage}"),
        *[(2, f"é😀 {passage.upper()}\nend")] * 2,
        (3, None),
        (4, ""),
        (None, passage),
    ]
    rows += [
        (5, long_text),
        (6, repetitive_text),
        (7, repetitive_text),
        (8, f"{generate_text(2, 60)} " * 2),
        (2, "same id, other text"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = remove_passages(docs, find_repeated_passages(docs))
    expected_unchanged = [
        (*rows[n], 0, [], rows[n][0] in (1, 6)) for n in (0, 3, 4, 5, 7, 9, 10)
    ]
    expected_modified = [
        *[(2, "é😀 \nend", 50, [1], False)] * 2,
        (5, "", 60_000, [1], False),
        (7, " ", 20_000, [6], False),
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_removed_words", "source_ids", "is_source"),
        expected_unchanged + expected_modified,
    )


def test_empty_input_returns_no_passages(spark):
    docs = documents(spark, [])
    assert remove_passages(docs, find_repeated_passages(docs)).collect() == []
