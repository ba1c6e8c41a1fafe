"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Lexicon and pattern labelling functions (voters) vote on every document. A label model estimates each voter's
reliability from the votes, and a linear classifier is trained on its posteriors. The classifier also uses
bag-of-words features, so it generalizes beyond the voters.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm.label_model import UNLABELLED, LabelModel, fit_label_model, sigmoid
from boxframe.llm.lexicons import THRESHOLDS, learn_lexicons
from boxframe.llm.logistic import CsrMatrix, fit_logistic
from boxframe.llm.tables import stratified_sample
from boxframe.llm.texts import map_texts, with_text_columns
from boxframe.llm.voters import (
    BUILT_IN_VOTERS,
    HIGH_DENSITY_THRESHOLD,
    LexiconVoter,
    TermIndex,
    Voter,
)
from boxframe.llm.words import hash_words, sorted_unique
from boxframe.operators.bloom import narrow
from boxframe.workspace import materialize

# Bounds the number of distinct vote combinations that the label model is fitted to.
MAX_VOTERS = 20
WORD_BUCKETS = 1 << 16

# The prior log odds of toxicity, and the minimum word count used when normalizing features by text length.
_PRIOR_LOG_ODDS = -3.0
_MIN_WORDS = 50


class ToxicityModel(NamedTuple):
    voters: Sequence[Voter]
    label_model: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(_extract_features(texts, self.voters)[1].times(self.weights))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = BUILT_IN_VOTERS,
    texts_per_label: int = 4000,
    classifier_texts: int = 8000,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and ``labels`` (``doc_id``, ``toxic``). ``labels`` may be small or empty.

    Additional lexicon voters are learned from about ``texts_per_label`` labelled documents per class. The label model
    is fitted to the votes on all documents, and the classifier to about ``classifier_texts`` distinct texts.
    Labels other than 0 and 1 and labels with no matching document are ignored. Conflicting labels resolve to 1.
    """
    if len(voters) + len(THRESHOLDS) > MAX_VOTERS:
        raise ValueError(f"At most {MAX_VOTERS - len(THRESHOLDS)} voters can be given")
    docs = docs.select("doc_id", "text")
    labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labels = materialize(labels, "labels")
    sample_df = stratified_sample(labels, texts_per_label, by="toxic")
    labelled_df = (
        narrow(docs, sample_df, ["doc_id"])
        .join(sample_df, "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    known_terms = {
        term
        for voter in voters
        if isinstance(voter, LexiconVoter)
        for term in voter.terms
    }
    voters = [
        *voters,
        *learn_lexicons(materialize(labelled_df, "labelled"), known_terms),
    ]

    label_model = _fit_label_model_from_votes(docs, labels, voters)
    weights = _fit_classifier(
        stratified_sample(docs.select("text"), classifier_texts), voters, label_model
    )
    return ToxicityModel(voters, label_model, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` as a whole is toxic.

    Null and empty texts get the baseline score. Rows are scored independently, so duplicates are preserved and
    identical texts get the same score. Other columns pass through, except that an existing ``score`` is overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs, lambda texts: [model_bc.value.score(texts)], "score DOUBLE"
    )


def _fit_label_model_from_votes(
    docs: DataFrame, labels: DataFrame, voters: Sequence[Voter]
) -> LabelModel:
    voter_bits = 1 << np.arange(len(voters))

    def encode_votes(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], TermIndex(batch["text"]).poll(voters)[0] @ voter_bits]

    votes_df = map_texts(docs, encode_votes, "doc_id BIGINT, ballot BIGINT").join(
        labels, "doc_id", "left"
    )
    vote_counts = (
        votes_df.fillna(UNLABELLED, "toxic")
        .groupBy("ballot", "toxic")
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("toxic", "ascending")])
    votes = vote_counts["ballot"].to_numpy()[:, None] & voter_bits > 0
    is_toxic_voter = np.array(
        [isinstance(voter, LexiconVoter) or voter.toxic for voter in voters], bool
    )
    return fit_label_model(
        votes,
        vote_counts["count"].to_numpy(),
        vote_counts["toxic"].to_numpy(),
        is_toxic_voter,
    )


def _fit_classifier(
    sample_df: DataFrame, voters: Sequence[Voter], label_model: LabelModel
) -> np.ndarray:
    def featurize(batch: pa.RecordBatch) -> list:
        votes, features = _extract_features(batch["text"], voters)
        list_arrays = (
            pa.ListArray.from_arrays(features.bounds, entries)
            for entries in (features.columns, features.values)
        )
        return [batch["draw"], label_model.posterior(votes), *list_arrays]

    hashed_df = sample_df.withColumn("draw", F.xxhash64("text"))
    output_schema = (
        "draw BIGINT, posterior DOUBLE, columns ARRAY<INT>, values ARRAY<FLOAT>"
    )
    table = map_texts(hashed_df, featurize, output_schema).toArrow()
    _, posteriors, columns, values = (
        column.combine_chunks() for column in table.sort_by("draw").columns
    )
    initial_weights = np.zeros(_n_dense_features(voters) + WORD_BUCKETS)
    initial_weights[0] = _PRIOR_LOG_ODDS
    if not len(table):
        return initial_weights
    features = CsrMatrix(
        columns.offsets.to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return fit_logistic(features, posteriors.to_numpy(), initial_weights)


def _n_dense_features(voters: Sequence[Voter]) -> int:
    return 1 + 2 * len(voters)


def _extract_features(
    texts: pa.Array, voters: Sequence[Voter]
) -> tuple[np.ndarray, CsrMatrix]:
    """Return the votes and a sparse feature matrix: intercept, votes, lexicon densities, L2-normalized hashed words."""
    term_index = TermIndex(texts)
    votes, hits = term_index.poll(voters)
    densities = np.log1p(
        hits
        / np.maximum(term_index.n_words, _MIN_WORDS)[:, None]
        / HIGH_DENSITY_THRESHOLD
    )
    dense = np.column_stack([np.ones(len(texts)), votes, densities])
    n_dense = dense.shape[1]
    n_features = dense.shape[1] + WORD_BUCKETS

    buckets = n_dense + (hash_words(term_index.vocabulary) % WORD_BUCKETS).astype(
        np.int64
    )
    dense_rows, dense_columns = np.nonzero(dense)
    flat_indices = np.concatenate(
        [
            dense_rows * n_features + dense_columns,
            term_index.owners * n_features + buckets[term_index.codes],
        ]
    )
    rows, columns = np.divmod(sorted_unique(flat_indices), n_features)
    is_word = columns >= n_dense
    values = (1 / np.sqrt(np.maximum(np.bincount(rows, is_word), _MIN_WORDS)))[rows]
    values[~is_word] = dense[dense_rows, dense_columns]
    row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return votes, CsrMatrix(
        row_offsets.astype(np.int32),
        columns.astype(np.int32),
        values.astype(np.float32),
    )
