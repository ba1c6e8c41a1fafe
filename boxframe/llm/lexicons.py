"""Learn lexicons of abusive words and stems from labelled texts in any language."""

from collections.abc import Set

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm.texts import map_texts
from boxframe.llm.voters import LexiconVoter, TermIndex

N_LEXICONS = 3
MAX_CANDIDATES = 3000
MAX_TERMS = 500
MIN_LIKELIHOOD_RATIO = 8
# (min density, min hits) pairs, assigned to the lexicons round-robin so that the votes also reflect the density of
# abusive terms. The hit count matters because a single match can exceed any density threshold in a short text.
THRESHOLDS = (
    (0, 1),
    (1 / 1000, 2),
    (1 / 500, 1),
    (1 / 300, 2),
    (1 / 200, 1),
    (1 / 100, 2),
)

# Factor applied to a toxic text's weight each time a selected term covers it.
_UNCOVERED_DECAY = 0.2
# Minimum gain (weighted coverage minus cost) to select a term, both absolute and as a fraction of all toxic texts.
_MIN_GAIN = 2.2
_MIN_GAIN_RATIO = 0.002
# Term weights and densities are summed as fixed-point integers so that the result is independent of row order.
_FIXED_POINT_SCALE = 10**6


def learn_lexicons(labelled: DataFrame, known_terms: Set[str]) -> list[LexiconVoter]:
    """Learn lexicon voters from a bounded, materialized DataFrame with ``text`` and ``toxic`` columns.

    Candidates are terms that are much more likely in toxic texts. Each lexicon is selected from them by greedy set
    cover over the toxic texts, with a different fold held out and a penalty for every clean text matched. Covered
    texts are down-weighted, so harmless words in a toxic text are not selected even if it has many near-duplicates.
    Candidates that appear in ``known_terms`` are always added to every lexicon.

    Returns an empty list if either label is missing or there are no candidates.
    """
    label_counts = dict(labelled.groupBy("toxic").count().collect())
    if len(label_counts) < 2:
        return []
    candidates = _candidates(
        labelled, clean_cost=MIN_LIKELIHOOD_RATIO * label_counts[1] / label_counts[0]
    )
    if not len(candidates):
        return []
    terms = candidates["term"].combine_chunks()
    costs = candidates["cost"].to_numpy()
    folds, term_matrix = _build_term_matrix(labelled.filter("toxic = 1"), terms)
    term_list = terms.to_pylist()
    covers = (
        {term_list[idx] for idx in _greedy_set_cover(term_matrix, folds != n, costs)}
        for n in range(N_LEXICONS)
    )
    lexicons = [sorted(cover | (known_terms & set(term_list))) for cover in covers]
    return [
        LexiconVoter(f"learned {n}", lexicons[n % N_LEXICONS], *cutoffs)
        for n, cutoffs in enumerate(THRESHOLDS)
    ]


def _candidates(labelled: DataFrame, clean_cost: float) -> pa.Table:
    """Return the terms with the highest density in toxic texts, with a ``cost`` for their matches in clean texts."""

    def aggregate_term_stats(batch: pa.RecordBatch) -> list:
        index = TermIndex(batch["text"])
        terms = index.all_terms()
        rows, term_ids, counts = index.counts(terms)
        toxic = batch["toxic"].to_numpy()[rows]
        weight = (_term_weight(counts) * _FIXED_POINT_SCALE).astype(int)
        stats = (
            toxic,
            toxic * weight,
            (1 - toxic) * weight,
            toxic * (counts * _FIXED_POINT_SCALE // index.n_words[rows]),
        )
        return [
            terms,
            *(
                np.bincount(term_ids, values, len(terms)).astype(int)
                for values in stats
            ),
        ]

    partial_sums = map_texts(
        labelled,
        aggregate_term_stats,
        "term STRING, n_toxic BIGINT, toxic BIGINT, clean BIGINT, density BIGINT",
    )
    totals = partial_sums.groupBy("term").sum().toDF(*partial_sums.columns)
    with_cost = totals.withColumn(
        "cost", F.col("clean") / _FIXED_POINT_SCALE * clean_cost
    )
    eligible = with_cost.filter(f"n_toxic >= 2 AND toxic / {_FIXED_POINT_SCALE} > cost")
    return (
        eligible.orderBy(F.desc("density"), F.length("term").desc(), F.desc("term"))
        .limit(MAX_CANDIDATES)
        .toArrow()
    )


def _term_weight(n_forms: np.ndarray) -> np.ndarray:
    """Return a term's log-scaled weight in a text. More forms of a stem weigh more, regardless of the label."""
    return np.log2(n_forms + np.float32(1))


def _build_term_matrix(
    toxic_docs: DataFrame, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hash-assigned fold and the document-term weight matrix."""

    def count_terms(batch: pa.RecordBatch) -> list:
        rows, term_ids, counts = TermIndex(batch["text"]).counts(terms)
        matrix = np.zeros((len(batch), len(terms)), np.uint8)
        matrix[rows, term_ids] = np.minimum(counts, 255)
        return [batch["draw"], [row.tobytes() for row in matrix]]

    hashed = toxic_docs.select(F.xxhash64("text").alias("draw"), "text")
    table = (
        map_texts(hashed, count_terms, "draw BIGINT, counts BINARY")
        .toArrow()
        .sort_by("draw")
    )
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8).reshape(
        len(table), len(terms)
    )
    return table["draw"].to_numpy() % (4 * N_LEXICONS), _term_weight(counts)


def _greedy_set_cover(
    term_matrix: np.ndarray, train_mask: np.ndarray, costs: np.ndarray
) -> list[int]:
    weights = train_mask.astype(term_matrix.dtype)
    gains = weights @ term_matrix - costs
    min_gain = max(_MIN_GAIN, _MIN_GAIN_RATIO * len(term_matrix))
    selected = []
    while len(selected) < MAX_TERMS and gains.max() >= min_gain:
        best = int(gains.argmax())
        covered = np.flatnonzero(term_matrix[:, best])
        gains -= (1 - _UNCOVERED_DECAY) * weights[covered] @ term_matrix[covered]
        weights[covered] *= _UNCOVERED_DECAY
        gains[best] = 0
        selected.append(best)
    return selected
