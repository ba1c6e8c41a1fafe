"""Turn raw documents into training batches: language filtering, deduplication, decontamination, redaction and packing.

Each stage takes the previous stage's output and ``sf_dir``, the directory of the corpus tables. All stages except the
last preserve their input columns. See the operators' docstrings for how edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.llm.decontamination import drop_contaminated, find_contamination
from boxframe.llm.language import fit_language_model, filter_by_language_score
from boxframe.llm.near_duplicates import drop_near_duplicates
from boxframe.llm.packing import Tokenizer, pack_into_buckets
from boxframe.llm.secret_scan import fit_secret_model, redact_secrets
from boxframe.llm.tables import held_out, read_documents, read_table, temp_column_name
from boxframe.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified confidently.

    The model is trained on the ``documents`` table. If that table has no language labels, all documents are dropped.
    """
    return filter_by_language_score(
        docs,
        fit_language_model(read_table(spark, sf_dir, "documents").filter(~held_out())),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id. Documents with a null id are dropped."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the text length changes. No documents are dropped."""
    original_length_col = temp_column_name()
    redacted_df = redact_secrets(
        docs.withColumn(original_length_col, F.length("text")), fit_secret_model(spark)
    )
    n_chars = F.when(
        F.length("text") != F.col(original_length_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_length_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents, including empty and very long ones, and pack their sequences into batches."""
    return pack_into_buckets(docs, Tokenizer())


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
