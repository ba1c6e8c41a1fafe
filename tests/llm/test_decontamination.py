import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boxframe.llm import simhash
from boxframe.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from tests.llm.corpus import (
    documents,
    edited,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def brute_force_contamination(docs, items):
    def get_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    docs, items = (
        [(key, re.findall(r"[^\W_]+", text.lower())) for key, text in rows]
        for rows in (docs, items)
    )
    item_frequencies = Counter(
        shingle for _, words in items for shingle in get_shingles(words)
    )
    weights = {
        shingle: math.ceil(1000 * math.log1p(len(items) / count))
        for shingle, count in item_frequencies.items()
    }
    for doc_id, words in docs:
        for item_id, item_words in items:
            item_shingles = get_shingles(item_words)
            if set(item_words) & set(words):
                windows = (
                    get_shingles(words[start : start + len(item_words)])
                    for start in range(len(words))
                )
                similarity = max(
                    sum(map(weights.get, item_shingles & window)) for window in windows
                ) / sum(map(weights.get, item_shingles))
                if similarity >= 0.8:
                    yield doc_id, item_id, similarity


@pytest.mark.parametrize("max_words", [1, 5, 47, 63])
def test_fingerprint_bits_match_majority_vote(spark, max_words):
    rng = random.Random(0)
    windows = [
        [signed(rng.getrandbits(64)) for _ in range(size)]
        for size in range(1, max_words + 1, 2)
    ]
    expected = []
    for window in windows:
        salted_hashes = [
            word_hash ^ simhash.region_salt(position)
            for position, word_hash in enumerate(window)
        ]
        bits = (
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in salted_hashes) > len(salted_hashes)
        )
        expected.append((len(window), signed(sum(bits))))
    df = spark.createDataFrame(
        [(len(window), window) for window in windows], "size INT, window ARRAY<BIGINT>"
    )
    assert_same_rows(simhash.with_fingerprint(df, max_words), expected)


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 9])
def test_fingerprints_within_hamming_radius_always_share_a_key(spark, radius):
    rng = random.Random(0)
    pairs = [
        (rng.getrandbits(64), sum(1 << bit for bit in rng.sample(range(64), radius)))
        for _ in range(3000)
    ]
    df = spark.createDataFrame(
        [tuple(map(signed, pair)) for pair in pairs], "fingerprint BIGINT, flips BIGINT"
    )
    indexed_df = df.withColumn("keys", simhash.index_keys(radius)).withColumn(
        "fingerprint", F.expr("fingerprint ^ flips")
    )
    assert indexed_df.filter(
        F.arrays_overlap("keys", simhash.probe_keys(radius))
    ).count() == len(pairs)


@pytest.mark.parametrize("max_broadcast_rows", [0, 10**7])
def test_matches_brute_force_across_item_sizes(spark, max_broadcast_rows):
    items = [
        (size, generate_text(size, size))
        for size in (3, 4, 5, 7, 8, 12, 13, 17, 18, 27, 28, 37, 38, 57, 58, 78, 200)
    ]
    docs = [
        (
            n,
            f"{generate_text(-n - 1000, n % 17)} {items[n % len(items)][1]} {generate_text(n + 500, n % 3)}",
        )
        for n in range(90)
    ]
    long_item = items[-1][1]
    docs += [
        (100, long_item.upper().replace(" ", "!!\n")),
        (101, edited(long_item, 30, 90, 150)),
        (102, long_item.replace(" ", " inserted ", 1)),
        (103, edited(items[-4][1], 25)),
        (104, edited(long_item, *range(0, 200, 12))),
        (105, " ".join(long_item.split()[:120])),
        (106, " ".join(sorted(long_item.split()))),
    ]
    expected = list(brute_force_contamination(docs, items))
    assert {doc_id for doc_id, *_ in expected} == {*range(90), 100, 101, 102, 103}
    tables = documents(spark, docs), table(spark, "benchmark", items)
    matches = find_contamination(*tables, max_broadcast_rows=max_broadcast_rows)
    assert_same_rows(matches.select("doc_id", "item_id", "similarity"), expected)


def test_matches_brute_force_with_inserted_or_deleted_words(spark):
    items = [(size, generate_text(size, size)) for size in range(29, 61)]
    copies = []
    # The perturbed copies are synthetic test data.
    for size, text in items:
        words = text.split()
        for position in (size // 3, size // 2):
            before, after = words[:position], words[position:]
            copies += [
                [*before, "inserted", *after],
                before + after[1:],
                after + before,
                before * 3,
            ]
            copies.append([*before, generate_text(1000, size), *after])
    docs = [
        (
            n,
            " ".join(
                [generate_text(n + 2000, n % 13), *copy, generate_text(n + 3000, n % 3)]
            ),
        )
        for n, copy in enumerate(copies)
    ]
    expected = list(brute_force_contamination(docs, items))
    assert len(expected) > 180
    matches = find_contamination(
        documents(spark, docs), table(spark, "benchmark", items)
    )
    assert matches.count() == len(expected)
    assert_same_rows(matches.select("doc_id", "item_id", "similarity"), expected)


def test_text_is_not_shuffled_when_candidates_exceed_broadcast_threshold(
    spark, set_conf, capsys
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(spark, [(n, generate_text(n, 30)) for n in range(5)])
    matches = find_contamination(
        docs, table(spark, "benchmark", [(7, generate_text(2, 30))])
    )
    matches.explain("formatted")
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        re.search(r"\b(text|words)#", columns) for columns in exchange_inputs
    )
    assert_same_rows(matches.select("doc_id", "item_id", "similarity"), [(2, 7, 1.0)])


@pytest.mark.parametrize("max_broadcast_rows", [0, 10**7])
def test_duplicate_rows_do_not_inflate_similarity(spark, max_broadcast_rows):
    words = generate_text(0, 24).split()
    high_overlap, low_overlap = (
        " ".join(["one", "two", *words[:size]]) for size in (22, 14)
    )
    docs = documents(
        spark,
        [
            (1, high_overlap),
            (1, low_overlap),
            (None, high_overlap),
            (2, low_overlap),
            (3, None),
            (4, ""),
        ]
        * 3,
    )
    benchmark = table(spark, "benchmark", [(7, " ".join(words))])
    matches = find_contamination(docs, benchmark, max_broadcast_rows=max_broadcast_rows)
    assert_same_rows(
        matches.select("doc_id", "item_id", "similarity", "start_word"),
        [(1, 7, 0.9, 0), (None, 7, 0.9, 0)],
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(0, 20)
    benchmark = table(
        spark,
        "benchmark",
        [
            (1, item),
            (1, item),
            (2, item),
            (3, None),
            (4, "?!"),
            (None, generate_text(1, 20)),
        ],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, item),
        (3, item),
        (3, "other"),
        (None, item),
        (5, generate_text(1, 20)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (6, f"{generate_text(2, 200_000)} {item}")])
    )
    matches = find_contamination(docs, with_conflicting_columns(benchmark))
    expected_clean = [(doc_id, False, [], 0.0) for doc_id in (1, 2, 3)]
    expected_contaminated = [
        *((doc_id, True, [1, 2], 1.0) for doc_id in (3, 3, None, 6)),
        (5, True, [], 1.0),
    ]
    flagged_df = flag_contamination(docs, matches)
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "item_ids", "similarity"),
        expected_clean + expected_contaminated,
    )
    clean_df = drop_contaminated(docs, matches)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text", "similarity"),
        [(*rows[n], "mine") for n in (0, 1, 4)],
    )


def test_empty_inputs_return_no_matches_and_use_no_python_udfs(spark, monkeypatch):
    docs = documents(spark, [(1, generate_text(0, 30))])
    items = table(spark, "benchmark", [(1, generate_text(0, 30))])
    monkeypatch.setattr("pyspark.sql.udf.UserDefinedFunction.__init__", None)
    assert find_contamination(docs.limit(0), items).collect() == []
    assert (
        drop_contaminated(docs, find_contamination(docs, items.limit(0))).collect()
        == docs.collect()
    )
