import duckdb
import pytest

from boxframe.llm import queries, queries_sql
from boxframe.llm.tables import SCHEMAS
from boxframe.sources.tables import table_path
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.near_duplicates,
            queries_sql.NEAR_DUPLICATES_SQL,
            id="near-duplicates",
        ),
        pytest.param(
            queries.similar_embeddings,
            queries_sql.SIMILAR_EMBEDDINGS_SQL,
            id="embeddings",
        ),
        pytest.param(
            queries.warc_archives, queries_sql.WARC_ARCHIVES_SQL, id="archives"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    result = query(spark, sample_dir)
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(table_path(sample_dir, name)).create_view(name)
        expected = conn.execute(sql)
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(result, expected.fetchall())
