"""Check invariants that apply to all built-in queries."""

import re
from pathlib import Path

import pytest
from deskwatch.plans.catalog import discover_queries
from tests.plans.test_against_sql import SQL_BY_QUERY
from tests.support.awkward import write_tables
from tests.support.compare import values

QUERIES = discover_queries()
QUERIES_WITHOUT_SQL = [
    name for name, query in QUERIES.items() if query not in SQL_BY_QUERY
]


def test_every_query_is_documented():
    docs_text = (Path(__file__).parents[2] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE) == list(QUERIES)


@pytest.mark.sweep
@pytest.mark.parametrize("name", QUERIES)
def test_queries_handle_empty_tables(spark, tmp_path, name):
    write_tables(
        tmp_path, {"instruments": [{"symbol": "ACME", "price_low": 1, "price_high": 2}]}
    )
    expected_count = 15 if name == "limit_what_if" else 0
    assert len(QUERIES[name](spark, str(tmp_path)).collect()) == expected_count


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_edge_case_tables(spark, awkward_tables, name):
    rows = QUERIES[name](spark, str(awkward_tables)).collect()
    assert rows
    assert all(
        value == value for row in rows for value in row
    ), "a figure is not a number"
