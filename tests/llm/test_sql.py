import duckdb
import pytest

from crawlsift.llm import queries, queries_sql
from tests.support import assert_same_rows

SQL_EQUIVALENTS = {
    queries.nearest_vectors: queries_sql.TOP_INNER_PRODUCTS,
    queries.repeated_passages: queries_sql.WORDS_OUTSIDE_REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", SQL_EQUIVALENTS)
def test_query_matches_sql_equivalent(spark, sample_folder, query):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_folder}/{table}.parquet").create_view(table)
        expected = conn.sql(SQL_EQUIVALENTS[query])
        actual_df = query(spark, sample_folder)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
