"""Secret scanning: high-recall rules generate candidates, and a random forest filters out false positives."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.llm import vocabulary
from boxframe.llm.secret_examples import generate_synthetic_findings
from boxframe.llm.secret_features import (
    CONTEXT_CHARS,
    CANDIDATE_PREFILTER_PATTERN,
    FindingFeatureExtractor,
    find_candidates,
)
from boxframe.llm.tables import join_findings, stratified_sample, temp_column_name
from boxframe.llm.texts import map_texts, replace_spans, sanitize_text
from boxframe.tasks import flat_map, iter_batch_rows
from boxframe.workspace import materialize

FINDING_COLUMNS = ("before", "value", "after", "path")


class SecretModel(NamedTuple):
    features: FindingFeatureExtractor
    forest: RandomForestClassificationModel


def fit_secret_model(
    spark: SparkSession,
    findings: DataFrame | None = None,
    vocabulary_path: str | None = None,
    findings_per_label: int = 20_000,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretModel:
    """Train the random forest on labelled ``findings``, which has ``FINDING_COLUMNS`` and a boolean ``is_secret``.

    Samples about ``findings_per_label`` distinct rows per label; both labels must be present. Null strings are
    treated as empty, and unlabelled rows are ignored. ``findings`` defaults to the output of
    ``generate_synthetic_findings``. The dictionary is built from the tiktoken rank file at ``vocabulary_path``,
    which defaults to the English vocabulary in ``TOKENIZER_DIR``.
    """
    extractor = FindingFeatureExtractor(
        vocabulary.read_pieces(vocabulary_path, vocabulary.ENGLISH_VOCABULARY_FILE)
    )
    if findings is None:
        findings = generate_synthetic_findings(spark, extractor.dictionary, seed=seed)
    labelled_df = findings.select(
        *(sanitize_text(name).alias(name) for name in FINDING_COLUMNS), "is_secret"
    )

    def extract_features(*finding: str) -> Iterator[tuple]:
        yield (extractor(*finding),)

    sample_df = stratified_sample(labelled_df, findings_per_label, by="is_secret")
    # Bootstrap sampling depends on partitioning and row order, so fix both to make training deterministic.
    sorted_df = sample_df.coalesce(1).sortWithinPartitions(*sample_df.columns)
    features_df = flat_map(
        sorted_df,
        extract_features,
        FINDING_COLUMNS,
        "features ARRAY<DOUBLE>",
        keep=["is_secret"],
    )
    examples_df = materialize(
        features_df.selectExpr("features", "int(is_secret) AS label"), "examples"
    )
    if examples_df.select("label").distinct().count() < 2:
        raise ValueError("The findings must include both secrets and false alarms")
    training_df = examples_df.withColumn("features", array_to_vector("features"))
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
    )
    return SecretModel(extractor, classifier.fit(training_df))


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = "source",
    min_probability: float = 0.5,
    name: str = "secrets",
) -> DataFrame:
    """Add column ``name``, a sorted array of ``(start, end, rule, probability)`` for the secrets in ``text``.

    Offsets are in code points. ``path`` optionally names the column that holds each text's source path. Secret values
    are never written to intermediate tables, and only rows that contain a secret are shuffled.

    Texts are scanned in full. Null and empty texts have no secrets, and a null path is treated as empty. Duplicate
    rows are preserved. Other columns pass through, except that an existing ``name`` column is overwritten.
    """
    source_path = sanitize_text(path) if path else F.lit("")
    key = F.xxhash64("text", source_path)
    scored_df = model.forest.transform(
        _candidates(docs, key, source_path, model.features)
    )
    scored_df = scored_df.withColumn("probability", vector_to_array("probability")[1])
    secrets_df = scored_df.filter(F.col("probability") >= min_probability)
    secrets_agg = F.sort_array(
        F.collect_set(F.struct("start", "end", "rule", "probability"))
    ).alias(name)
    joined_df = join_findings(
        docs,
        key,
        materialize(secrets_df.groupBy("row_key").agg(secrets_agg), "secrets"),
    )
    return joined_df.withColumn(name, F.coalesce(name, F.array()))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = "source",
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret ``find_secrets`` detects in ``text`` with ``replacement``, keeping all rows and columns."""
    secrets_col = temp_column_name()
    return replace_spans(
        find_secrets(docs, model, path, name=secrets_col), secrets_col, replacement
    ).drop(secrets_col)


def _candidates(
    docs: DataFrame,
    key: Column,
    source_path: Column,
    extractor: FindingFeatureExtractor,
) -> DataFrame:
    extractor_bc = docs.sparkSession.sparkContext.broadcast(extractor)
    output_fields = (
        "row_key BIGINT",
        "rule STRING",
        "start INT",
        "end INT",
        "features ARRAY<DOUBLE>",
    )

    def extract_candidates(batch: pa.RecordBatch) -> list:
        candidates = []
        prefiltered = batch.filter(
            pc.match_substring_regex(batch["text"], CANDIDATE_PREFILTER_PATTERN)
        )
        for row_key, text, path in iter_batch_rows(
            prefiltered, ["row_key", "text", "path"]
        ):
            for rule, start, end in find_candidates(text):
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                after = text[end : end + CONTEXT_CHARS]
                candidates.append(
                    (
                        row_key,
                        rule,
                        start,
                        end,
                        extractor_bc.value(before, text[start:end], after, path),
                    )
                )
        return list(zip(*candidates)) or [[]] * len(output_fields)

    candidates_df = map_texts(
        docs.select(key.alias("row_key"), "text", source_path.alias("path")),
        extract_candidates,
        ", ".join(output_fields),
    )
    return candidates_df.withColumn("features", array_to_vector("features"))
