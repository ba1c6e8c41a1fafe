"""Parse saved annotation server responses: pages of annotated files, and tag dictionaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxframe.functions.numbers import ceil_div
from boxframe.operators.columns import expand_struct
from boxframe.operators.screening import REASON_COLUMN, flag_invalid_rows
from boxframe.operators.skew import get_latest_records, skew_join
from boxframe.sources.tables import FILE_TAGS_SCHEMA, VERSION_KEY

PAGE_KEY = (*VERSION_KEY, "page_offset")

RESPONSE_SCHEMA = """STRUCT<data: STRUCT<
    files: ARRAY<STRUCT<url: STRING, name: STRING, tags: ARRAY<STRUCT<id: STRING, name: STRING,
        annotations: ARRAY<STRUCT<boundingPoly: ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>>>>>,
    total: BIGINT,
    tags: ARRAY<STRUCT<id: STRING, labelMapId: BIGINT, name: STRING>>>>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse ``files``, ``total`` and ``tags`` from each response, and set a ``reason`` on invalid responses.

    A valid response must contain the list expected for its endpoint. Only rejected responses keep their ``body``.
    """
    # Spark's parser returns partial results for truncated JSON and ignores trailing text. Wrapping the body in an
    # envelope detects both, because either one stops the parser from reaching the final sentinel field.
    envelope = F.concat(F.lit('{"response":'), "body", F.lit(',"closed":true}'))
    parsed = F.from_json(
        envelope,
        f"response {RESPONSE_SCHEMA}, closed BOOLEAN, misfit STRING",
        _STRICT_JSON_OPTIONS,
    )
    # Reparse bodies that do not match the schema, to distinguish a type mismatch from malformed JSON.
    is_valid_json = F.isnotnull("closed") & (
        F.isnull("misfit") | F.try_parse_json(envelope).isNotNull()
    )
    data = F.col("response.data")
    has_list = F.when(F.col("endpoint") == "files", data["files"].isNotNull()).when(
        F.col("endpoint") == "tags", data["tags"].isNotNull()
    )
    flagged_df = flag_invalid_rows(
        expand_struct(responses_df, parsed),
        http_error=~F.col("http_status").eqNullSafe(200),
        no_body=F.isnull("body"),
        invalid_json=~is_valid_json,
        unknown_endpoint=has_list.isNull(),
        no_list=~has_list,
    )
    output_cols = {
        "body": F.when(F.isnotnull(REASON_COLUMN), F.col("body")),
        "files": data["files"].cast(
            f"ARRAY<STRUCT<url: STRING, name: STRING, tags: {FILE_TAGS_SCHEMA}>>"
        ),
        "total": data["total"],
        "tags": data["tags"],
    }
    return flagged_df.withColumns(output_cols).drop("response", "closed", "misfit")


def get_latest_pages(pages_df: DataFrame) -> DataFrame:
    """Deduplicate accepted responses, keeping the latest for each page of files."""
    return get_latest_records(
        pages_df.filter("endpoint = 'files'").select(*PAGE_KEY, "request_id", "files"),
        PAGE_KEY,
        ["request_id"],
    )


def explode_page_files(pages_df: DataFrame) -> DataFrame:
    """Explode each page into one row per file, with its ``file_pos``, ``url``, ``name`` and nested ``tags``."""
    exploded_df = pages_df.select(
        "request_id", *PAGE_KEY, F.posexplode("files").alias("file_pos", "file")
    )
    return exploded_df.select("request_id", "file_pos", *PAGE_KEY, "file.*")


def get_latest_tags(pages_df: DataFrame) -> DataFrame:
    """Return each version's tags from its latest accepted response, in the ``version_tags`` table schema."""
    latest_df = get_latest_records(
        pages_df.filter("endpoint = 'tags'").select(*VERSION_KEY, "request_id", "tags"),
        VERSION_KEY,
        ["request_id"],
    )
    exploded_df = latest_df.select(
        *VERSION_KEY, F.posexplode("tags").alias("pos", "tag")
    )
    return exploded_df.selectExpr(
        *VERSION_KEY,
        "pos",
        "tag.id AS tag_id",
        "tag.labelMapId AS label_map_id",
        "tag.name",
    )


def compute_page_coverage(responses_df: DataFrame) -> DataFrame:
    """Compare the fetched pages in parsed responses with the pages expected from each version's latest ``total``.

    Expected offsets are counted rather than enumerated, so an implausibly large total adds no cost. The first gap
    is the smallest unfetched offset that is either 0 or directly follows a fetched page.
    """
    requests_df = responses_df.filter("endpoint = 'files'").withColumn(
        "good", F.isnull(REASON_COLUMN)
    )
    request_id_with_total = F.when(
        F.expr("good AND total >= 0 AND page_limit > 0"), F.col("request_id")
    )
    versions_df = requests_df.groupBy(*VERSION_KEY).agg(
        F.max_by("total", request_id_with_total).alias("total"),
        F.coalesce(F.max_by("page_limit", request_id_with_total), F.lit(1)).alias(
            "page_limit"
        ),
        F.count_distinct(F.when(~F.col("good"), F.col("request_id"))).alias("n_bad"),
    )
    versions_df = versions_df.withColumn(
        "n_expected",
        F.greatest(ceil_div(F.col("total"), F.col("page_limit")), F.lit(1)),
    )

    version_cols = [*VERSION_KEY, "total", "page_limit", "n_expected", "n_bad"]
    fetched_df = (
        skew_join(
            requests_df.filter("good AND page_offset >= 0").select(*PAGE_KEY),
            versions_df,
            VERSION_KEY,
            "inner",
        )
        .selectExpr(
            *version_cols,
            "page_offset DIV page_limit AS page_no",
            "page_offset % page_limit = 0 AS aligned",
        )
        .filter("aligned AND page_no < n_expected")
    )
    candidates_df = fetched_df.selectExpr(
        *version_cols, "stack(2, page_no, true, page_no + 1, false) AS (page_no, found)"
    )
    candidates_df = candidates_df.unionByName(
        versions_df.selectExpr(*version_cols, "0L AS page_no", "false AS found")
    )
    gaps_df = (
        candidates_df.groupBy(*version_cols, "page_no")
        .agg(F.bool_or("found").alias("found"))
        .groupBy(*version_cols)
        .agg(
            F.expr("n_expected - count_if(found)").alias("n_missing"),
            F.expr(
                "min(page_no) FILTER (WHERE NOT found AND page_no < n_expected)"
            ).alias("first_gap"),
        )
    )
    return gaps_df.selectExpr(
        *VERSION_KEY,
        "total",
        "n_expected",
        "n_missing",
        "n_bad",
        "first_gap * page_limit AS resume_offset",
    )
