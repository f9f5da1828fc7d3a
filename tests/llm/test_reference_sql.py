import duckdb
import pytest

from tallyward.llm import queries, reference_sql
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "name",
    ["top_scoring_embeddings", "near_duplicate_components", "repeated_passage_removal"],
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{medium_tables}/{table}.parquet'"
        )
    expected = connection.sql(getattr(reference_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, medium_tables).toArrow(), expected)
