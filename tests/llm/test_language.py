import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from boxframe.llm import queries
from boxframe.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from boxframe.llm.lattice import Lattice, PieceTrie
from tests.llm.corpus import (
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows, load

SYLLABLES_BY_LANGUAGE = {
    "aa": "ka ki ku ta ti na ni".split(),
    "bb": "lö mü schr ein ung ber".split(),
    "cc": list("的一是不了人我在"),
}


def iter_segmentations(text, pieces):
    if not text:
        yield []
    for piece in pieces:
        if text.startswith(piece):
            yield from (
                [piece, *rest]
                for rest in iter_segmentations(text[len(piece) :], pieces)
            )


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie(
        [b" a", b"ab", b"aba", b"ba", b" abab", b"bb", "é".encode(), b"abba!"]
    )
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)))
    piece_probs = dict(zip(trie.pieces, probabilities))
    words = ["a", "abab", "babbaba", "ébé", "abba"]
    frequencies = np.array([1, 2, 3, 4, 5])

    likelihoods, counts = [], Counter()
    for word, frequency in zip(words, frequencies):
        paths = [
            (path, math.prod(map(piece_probs.get, path)))
            for path in iter_segmentations(f" {word}".encode(), trie.pieces)
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            counts.update(
                {
                    piece: path.count(piece) * frequency * weight / likelihoods[-1]
                    for piece in path
                }
            )

    lattice = Lattice(pa.array(words), trie)
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    expected_counts = [counts[piece] for piece in trie.pieces]
    assert lattice.expected_counts(probabilities, frequencies) == pytest.approx(
        expected_counts
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = {doc["doc_id"]: doc for doc in load(sample_dir, "documents")}
    rows = queries.languages(spark, sample_dir).collect()
    held_out_ids = {row.doc_id for row in rows if row.held_out}
    assert held_out_ids == {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean(
            [row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out]
        )
        > 0.97
    )

    mislabeled_rows = [
        (n, doc["text"], "xx" if n in held_out_ids else doc["lang"], "elsewhere")
        for n, doc in docs.items()
    ]
    assert_same_rows(
        queries.languages(spark, write_corpus(tmp_path, documents=mislabeled_rows)),
        rows,
        1e-6,
    )


def test_handles_edge_case_rows(spark):
    training_rows = [
        (n, generate_text(n, 50, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(10)
    ]
    invalid_rows = [(1, None, "dd"), (2, "123", "ee"), (3, "kaki", None)]
    model = fit_language_model(
        with_conflicting_columns(
            documents(spark, [*training_rows, *training_rows, *invalid_rows])
        )
    )
    assert model.languages == list(SYLLABLES_BY_LANGUAGE)

    mixed_language_text = f"{generate_text(0, 1000, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(0, 400_000, SYLLABLES_BY_LANGUAGE['bb'])}"
    texts = [
        None,
        "",
        "12 ?! 😀 ́",
        "KAKITA!!",
        "我的人" * 200_000,
        mixed_language_text,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (3, texts[3]), (None, "mülö")])
    )
    rows = (
        identify_language(docs, model).select("doc_id", "lang_pred", "score").collect()
    )
    expected_identified = [(3, "aa"), (3, "aa"), (4, "cc"), (5, "bb"), (None, "bb")]
    assert_same_rows(
        [row[:2] for row in rows],
        [(0, "und"), (1, "und"), (2, "und"), *expected_identified],
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )
    assert_same_rows(
        filter_by_language_score(docs, model).select("doc_id", "score"),
        [(doc_id, "mine") for doc_id, _ in expected_identified],
    )


def test_tie_resolves_to_first_language_and_scores_below_threshold(spark):
    docs = documents(spark, [(1, "same", "bb"), (2, "same", "aa")])
    model = fit_language_model(docs)
    assert_same_rows(
        identify_language(docs, model).select("lang_pred", "score"), [("aa", 0.5)] * 2
    )
    assert filter_by_language_score(docs, model).collect() == []


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert (
        identify_language(documents(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), model).collect() == []
