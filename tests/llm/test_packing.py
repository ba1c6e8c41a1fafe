import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boxframe.llm.packing import (
    Tokenizer,
    collate_batches,
    optimal_boundaries,
    pack_into_buckets,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def padded_size(histogram, boundaries):
    return sum(
        count * min(end for end in boundaries if end >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = lengths = sorted(histogram)
    boundaries = optimal_boundaries(
        lengths, [histogram[length] for length in lengths], n_buckets
    )
    candidates = itertools.combinations(
        shorter_lengths, min(n_buckets - 1, len(shorter_lengths))
    )
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_batches_contain_each_token_once_within_token_budget(spark, tokenizer):
    texts = [
        *(generate_text(n, n % 90) for n in range(300)),
        None,
        "é😀<|endoftext|>",
        generate_text(0, 30_000),
        "a" + " " * 1_100_000,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    packed_df = pack_into_buckets(
        docs, tokenizer, max_length=256, n_buckets=5, batch_tokens=2000
    )
    rows = sorted(packed_df.collect())

    tokens_by_doc = defaultdict(list)
    batches = defaultdict(list)
    for row in rows:
        tokens_by_doc[row.doc_id] += np.frombuffer(
            row.tokens, tokenizer.dtype, row.n_tokens
        ).tolist()
        batches[row.batch_id].append(row)
    assert all(
        tokens.pop() == tokenizer.end_of_text for tokens in tokens_by_doc.values()
    )
    decoded_texts = [
        b"".join(tokenizer.pieces[n] for n in tokens).decode()
        for tokens in tokens_by_doc.values()
    ]
    assert decoded_texts == [text or "" for text in texts]

    histogram = dict(sorted(Counter(row.n_tokens for row in rows).items()))
    boundaries = optimal_boundaries(list(histogram), list(histogram.values()), 5)
    assert sum(row.padded_length for row in rows) == padded_size(histogram, boundaries)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch_rows in batches.values():
        (length,) = {row.padded_length for row in batch_rows}
        assert (
            sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
            and len(batch_rows) * length <= 2000
        )
        partial_batch_counts[length] += len(batch_rows) < 2000 // length
    assert max(partial_batch_counts.values()) <= 1
    assert_same_rows(
        pack_into_buckets(docs.repartition(5), tokenizer, 256, 5, 2000), rows
    )


def test_collates_duplicate_and_null_id_rows_with_padding(spark, tokenizer):
    docs = documents(spark, [(1, "one two"), (1, "one two"), (None, "")])
    (batch,) = collate_batches(
        pack_into_buckets(docs, tokenizer, n_buckets=1), tokenizer
    ).collect()
    matrix = (
        np.frombuffer(batch.tokens, tokenizer.dtype)
        .reshape(3, batch.padded_length)
        .tolist()
    )
    expected = [
        *[(1, 3, tokenizer.encode("one two").tolist())] * 2,
        (None, 1, [tokenizer.end_of_text] * 3),
    ]
    assert_same_rows(zip(batch.doc_ids, batch.lengths, matrix), expected)


def test_empty_input_returns_no_batches(spark, tokenizer):
    assert pack_into_buckets(documents(spark, []), tokenizer).collect() == []
