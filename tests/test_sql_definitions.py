"""Tests comparing plan results with their SQL definitions, run in DuckDB on the sample tables."""

from datetime import datetime

import duckdb
import pytest

from lexloom.plans import definitions, inputs
from lexloom.plans.catalog import all_plans
from tests.brute.verify import assert_same_rows
from tests.support import run_plans_concurrently, selected_names

PLANS_WITH_SQL_DEFINITIONS = [
    name for name in all_plans() if hasattr(definitions, name.upper())
]


@pytest.fixture(scope="module")
def database(sample_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in inputs.SCHEMAS:
            connection.read_parquet(inputs.table_path(sample_dir, table)).create_view(
                table
            )
        yield connection


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    return run_plans_concurrently(
        spark,
        sample_dir,
        all_plans(),
        selected_names(request, "test_a_plan_meets_its_definition"),
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL_DEFINITIONS)
def test_a_plan_meets_its_definition(name, results, database):
    rows = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in results[name].result()
    ]
    assert_same_rows(rows, database.sql(getattr(definitions, name.upper())).fetchall())
