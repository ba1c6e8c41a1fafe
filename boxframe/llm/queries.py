"""Queries that run each corpus operator on a full table in ``data_dir`` with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxframe.llm.decontamination import find_contamination, flag_contamination
from boxframe.llm.language import fit_language_model, identify_language
from boxframe.llm.near_duplicates import group_near_duplicates
from boxframe.llm.packing import Tokenizer, pack_into_buckets
from boxframe.llm.passages import remove_passages, find_repeated_passages
from boxframe.llm.personal_data import BASE_KINDS, find_personal_data
from boxframe.llm.secret_scan import find_secrets, fit_secret_model
from boxframe.llm.similar_vectors import group_similar_vectors
from boxframe.llm.tables import held_out, read_documents, read_table
from boxframe.llm.toxicity import fit_toxicity_model, score_toxicity
from boxframe.llm.warc import read_warc, write_warc
from boxframe.operators.skew import skew_join
from boxframe.sources.job_output import resolve_output_root
from boxframe.workspace import materialize


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in every document.

    ``spans`` lists all matches as ``kind:start:end``, and ``base_sha256`` hashes the spans of the four ``BASE_KINDS``.
    """
    scanned = find_personal_data(read_documents(spark, data_dir))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(filter_by_kind(*BASE_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("personal_data"), "kind").alias("spans"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles and mark the smallest id in each cluster as kept."""
    return group_near_duplicates(read_documents(spark, data_dir), threshold)


def toxicity(spark: SparkSession, data_dir: str, cutoff: float = 0.3) -> DataFrame:
    """Score every document for toxicity, training only on the labels of documents that are not held out."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out())
        ),
    )
    predicted = (F.col("score") >= cutoff).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def languages(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Predict every document's language with a model trained on the documents that are not held out."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out()), vocabulary_path
    )
    predictions = identify_language(read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Cluster similar embeddings, count each one's near neighbours, and mark the smallest id in each cluster as kept."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"), threshold)


def length_buckets(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenize every document and batch its sequences by length to reduce padding."""
    return pack_into_buckets(
        read_documents(spark, data_dir), Tokenizer(vocabulary_path)
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains."""
    matches = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    flagged = flag_contamination(read_table(spark, data_dir, "documents"), matches)
    return flagged.select("doc_id", "contaminated", "item_ids", "similarity")


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Remove long passages that already occur in an earlier document, and report their source documents.

    ``repeats`` flags documents that had text removed; ``shares_passage`` flags both those documents and their sources.
    """
    passages = find_repeated_passages(read_documents(spark, data_dir), min_words)
    docs = remove_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), passages
    )
    has_repeats = F.col("n_removed_words") > 0
    return docs.select(
        "doc_id",
        has_repeats.alias("repeats"),
        (has_repeats | F.col("is_source")).alias("shares_passage"),
        "n_removed_words",
        "source_ids",
        _format_spans(F.col("removed")).alias("removed"),
        "text",
    )


def secrets(
    spark: SparkSession, data_dir: str, findings: str | None = None
) -> DataFrame:
    """Locate the credentials in every document and report them as ``rule:start:end``.

    ``findings`` is an optional path to a Parquet table of reviewed findings to train on instead of synthetic ones.
    """
    model = fit_secret_model(spark, spark.read.parquet(findings) if findings else None)
    return find_secrets(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        (F.size("secrets") > 0).alias("has_secret"),
        F.size("secrets").cast("long").alias("n_secrets"),
        F.array_max("secrets.probability").alias("probability"),
        _format_spans(F.col("secrets"), "rule").alias("spans"),
    )


def warc_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the metadata of each page's record.

    Each revisit record is joined to its response record to get the payload length and the referenced page id.
    """
    output_dir = resolve_output_root(spark, output)
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records = read_warc(spark, output_dir).withColumn(
        "n_bytes", F.length("payload").cast("long")
    )
    records = materialize(records.drop("path", "url", "payload"), "records")
    responses, revisits = (
        records.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    response_lookup = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "n_bytes"
    ).distinct()
    resolved_revisits = skew_join(
        revisits.drop("n_bytes"), response_lookup, ["refers_to_record"]
    )
    all_records = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return all_records.selectExpr(
        "page_id",
        "n_bytes AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def _format_spans(spans: Column, *labels: str) -> Column:
    fields = (*labels, "start", "end")
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
