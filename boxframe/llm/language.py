"""Language identification with one unigram model per language over a fixed vocabulary of word pieces (Kudo, 2018).

A text's probability is summed over all possible segmentations rather than taken from a single tokenization.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.llm import vocabulary
from boxframe.llm.lattice import Lattice, PieceTrie
from boxframe.llm.tables import stratified_sample, temp_column_name
from boxframe.llm.texts import map_texts, with_text_columns
from boxframe.llm.words import tokenize_letter_runs
from boxframe.workspace import materialize

UNDETERMINED = "und"

# Smoothing weights for interpolating each language with the pooled (all-language) and uniform piece distributions.
_POOLED_WEIGHT = 0.01
_UNIFORM_WEIGHT = 0.001


class LanguageModel(NamedTuple):
    """A log prior and a row of piece probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    probabilities: np.ndarray
    trie: PieceTrie

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        words = tokenize_letter_runs(texts)
        encoded = words.values.dictionary_encode()
        lattice = Lattice(encoded.dictionary, self.trie)
        word_ids = encoded.indices.to_numpy()
        text_ids = words.owners
        word_log_probs = (
            lattice.log_likelihoods(row)[word_ids] for row in self.probabilities
        )
        text_log_probs = [
            np.bincount(text_ids, log_probs, len(texts)) for log_probs in word_log_probs
        ]
        log_joint = np.column_stack(text_log_probs) + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        predictions = np.array(self.languages)[log_joint.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary_path: str | None = None,
    texts_per_language: int = 3000,
    n_iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to rows of ``text`` and ``lang`` by expectation maximisation.

    About ``texts_per_language`` distinct texts are sampled per language and used without truncation. Rows with no
    language or no letters contribute no piece counts, and a model with no usable rows predicts ``und`` for every text.
    ``vocabulary_path`` is a tiktoken rank file and defaults to the multilingual one in ``TOKENIZER_DIR``.
    """
    trie = PieceTrie(
        vocabulary.read_pieces(vocabulary_path, vocabulary.MULTILINGUAL_VOCABULARY_FILE)
    )
    sample = stratified_sample(
        labelled_df.select("lang", "text"), texts_per_language, by="lang"
    )
    frequencies = materialize(_count_word_frequencies(sample), "words")
    languages = sorted(
        row.lang for row in frequencies.select("lang").distinct().collect()
    )
    probabilities = np.full((len(languages), len(trie.pieces)), 1 / len(trie.pieces))
    if not languages:
        return LanguageModel(languages, np.empty(0), probabilities, trie)

    broadcast_trie = labelled_df.sparkSession.sparkContext.broadcast(trie)
    for _ in range(n_iterations):
        counts = _expectation_step(
            frequencies, languages, probabilities, broadcast_trie
        )
        unsmoothed = counts / counts.sum(axis=1, keepdims=True)
        smoothing = _POOLED_WEIGHT * unsmoothed.mean(axis=0) + _UNIFORM_WEIGHT / len(
            trie.pieces
        )
        probabilities = (1 - _POOLED_WEIGHT - _UNIFORM_WEIGHT) * unsmoothed + smoothing
    row_counts = dict(labelled_df.groupBy("lang").count().collect())
    return LanguageModel(
        languages, np.log([row_counts[lang] for lang in languages]), probabilities, trie
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``language_col`` and its posterior as ``score_col``.

    Texts that are null or have no letters get ``und`` with score 0. Ties go to the language that sorts first. Rows are
    scored independently, so duplicates are kept. Existing columns with either name are replaced; others pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        f"`{language_col}` STRING, `{score_col}` DOUBLE",
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``. No columns are added."""
    language_col = temp_column_name()
    score_col = temp_column_name()
    scored = identify_language(docs, model, language_col, score_col)
    return scored.filter(
        (F.col(language_col) != UNDETERMINED) & (F.col(score_col) >= min_score)
    ).drop(language_col, score_col)


def _count_word_frequencies(sample: DataFrame) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> list[pa.Array]:
        words = tokenize_letter_runs(batch["text"])
        occurrences = pa.table(
            {"lang": batch["lang"].take(words.owners), "text": words.values}
        )
        counts = occurrences.group_by(["lang", "text"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        return [column.combine_chunks() for column in counts.columns]

    partial_counts = map_texts(
        sample, count_words, "lang STRING, text STRING, n BIGINT"
    )
    return partial_counts.groupBy("lang", "text").agg(F.sum("n").alias("n"))


def _expectation_step(
    frequencies: DataFrame,
    languages: list[str],
    probabilities: np.ndarray,
    broadcast_trie: Broadcast,
) -> np.ndarray:
    """Compute expected piece counts per language. The data collected to the driver is no larger than the model."""

    def compute_expected_counts(batch: pa.RecordBatch) -> list[np.ndarray]:
        counts = np.zeros(probabilities.shape)
        for lang_idx, lang in enumerate(languages):
            words = batch.filter(pc.equal(batch["lang"], lang))
            lattice = Lattice(words["text"], broadcast_trie.value)
            counts[lang_idx] = lattice.expected_counts(
                probabilities[lang_idx], words["n"].to_numpy()
            )
        flat_indices = np.flatnonzero(counts)
        return [flat_indices, counts.flat[flat_indices]]

    partial_counts = map_texts(
        frequencies, compute_expected_counts, "cell BIGINT, n DOUBLE"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts
