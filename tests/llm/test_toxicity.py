"""The toxic texts in this module are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from boxframe.llm import queries
from boxframe.llm.label_model import UNLABELLED, fit_label_model
from boxframe.llm.lexicons import learn_lexicons
from boxframe.llm.toxicity import fit_toxicity_model, score_toxicity
from boxframe.llm.voters import TermIndex
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows


def generate_toxic_text(seed, abusive_words):
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(40, 200)).split()
    for _ in range(1 + len(words) // 60):
        words.insert(rng.randrange(len(words)), rng.choice(abusive_words))
    return " ".join(words)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    recalls = np.array([0.8, 0.6, 0.5, 0.7, 0.4])
    false_positive_rates = np.array([0.02, 0.01, 0.05, 0.03, 0.02])
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], recalls, false_positive_rates
    )
    correlated_votes = votes[:, 4] ^ (rng.random(len(y_true)) < 0.01)
    vote_patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]), axis=0, return_counts=True
    )

    model = fit_label_model(
        vote_patterns, counts, np.full(len(counts), UNLABELLED), np.ones(6, bool)
    )
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.firing_rates()[:, :5] == pytest.approx(
        np.array([false_positive_rates, recalls]), abs=0.02
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    p_correlated_only, p_with_independent_vote = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 0, 0, 0, 1, 1]], bool)
    )
    assert p_correlated_only < 0.2 < 0.8 < p_with_independent_vote


def test_learns_new_toxic_terms_without_leaking_held_out_labels(
    spark, tmp_path_factory
):
    new_terms = [f"grr{syllable}" for syllable in SYLLABLES]
    toxic_terms = {0: new_terms, 1: ["idiot", "moron", "loser"]}
    docs = [
        (
            n,
            (
                generate_toxic_text(n, toxic_terms[n % 12])
                if n % 12 in toxic_terms
                else generate_text(n, 120)
            ),
        )
        for n in range(1200)
    ]
    labels = [(n, 1, int(n % 12 in toxic_terms)) for n in range(800)]

    def score_corpus(labels, docs):
        return queries.toxicity(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
            ),
        )

    rows = score_corpus(labels, docs).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == (row.doc_id % 12 in toxic_terms)
                for row in rows
                if row.held_out
            ]
        )
        > 0.99
    )
    flipped_labels = [
        (n, 0, 1 - toxic if is_held_out(n) else toxic) for n, _, toxic in labels
    ]
    assert_same_rows(
        score_corpus(
            flipped_labels, [(*doc, "xx", "elsewhere") for doc in reversed(docs)]
        ),
        rows,
    )


def test_stem_rare_in_clean_texts_is_learned_but_single_match_fires_only_some_voters(
    spark,
):
    toxic_texts = [
        " ".join(f"grr{syllable}" for syllable in SYLLABLES[n::3]) for n in range(3)
    ]
    toxic_texts += [f"{generate_text(n, 10)} idiot" for n in range(30)]
    clean_texts = [
        f"{generate_text(100 + n, 10)} {'grrx' if n < 3 else ''}" for n in range(240)
    ]
    rows = [*((text, 1) for text in toxic_texts), *((text, 0) for text in clean_texts)]
    voters = learn_lexicons(
        spark.createDataFrame(rows, "text STRING, toxic INT"), set()
    )
    assert all("grr*" in voter.terms for voter in voters)
    (single_match_votes, multi_match_votes), _ = TermIndex(
        pa.array(["one grrba", "grrba and grrco"])
    ).poll(voters)
    assert multi_match_votes.all() and 0 < single_match_votes.sum() < len(voters)


def test_classifier_generalizes_beyond_voters_without_labels_and_handles_edge_cases(
    spark,
):
    texts = [
        (
            f"{generate_toxic_text(n, ['idiot', 'moron'])} blorg shit"
            if n % 5 == 0
            else generate_text(n, 80)
        )
        for n in range(500)
    ]
    edge_cases = [
        (600, None),
        (601, ""),
        (None, "..."),
        *[(602, "you idiot, shit")] * 2,
    ]
    edge_cases += [(603, "blorg"), (604, generate_text(0, 300_000))]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_cases])
    )
    invalid_labels_df = table(
        spark, "labels", [(None, 1, 1), (1, 1, None), (2, 1, 7), (9999, 1, 1)]
    )
    scored_df = score_toxicity(docs_df, fit_toxicity_model(docs_df, invalid_labels_df))
    rows = scored_df.select("doc_id", "score").collect()
    scores = dict(rows)
    assert scored_df.columns == docs_df.columns and len(rows) == len(texts) + len(
        edge_cases
    )
    assert all((scores[n] > 0.5) == (n % 5 == 0) for n in range(500))
    assert scores[600] == scores[601] == scores[None] < scores[603] < 0.3 < scores[602]
    assert scores[604] < 0.3


def test_empty_corpus_returns_no_scores(spark, tmp_path):
    assert queries.toxicity(spark, write_corpus(tmp_path)).collect() == []
