import duckdb
import pytest

from adtally.catalog import get_equivalent_sql
from adtally.llm import queries
from tests.support import assert_rows_equal, get_data_dir


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.archived_pages]
)
def test_query_matches_equivalent_sql(spark, query):
    data_dir = get_data_dir("sf0.01")
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = conn.sql(get_equivalent_sql(query)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(
        *(
            zip(*result.to_pydict().values(), strict=True)
            for result in (actual, expected)
        )
    )
