import duckdb
import pytest

from stayrank.llm import queries, queries_sql
from tests.llm.corpus import to_sorted_tuples


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
    ],
    ids=["near duplicates", "archive"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    actual = query(spark, sample_dir)
    expected = connection.sql(statement)
    assert actual.columns == expected.columns
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected.fetchall())
