"""Every job that has a DuckDB statement returns the same rows as it.

Runs on the small copy of the tables with nulls, repeated rows and repeated
keys, where the edge cases live.
"""

import duckdb
import pytest

from forecourt.plans import jobs
from forecourt.sql import oracle_queries
from tests.compare import register_tables, same_rows
from tests.conftest import data_dir

TABLES = ["car_sales_raw", "dial_codes", "catalog_removals", "sales_csv_lines"]
NAMES = sorted(n for n in oracle_queries() if hasattr(jobs, n))


@pytest.fixture(scope="module")
def odd_db():
    con = duckdb.connect()
    register_tables(con, data_dir("odd"), TABLES)
    yield con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, odd_db, name):
    expected = odd_db.execute(oracle_queries()[name]).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, data_dir("odd")).collect()]
    ok, message = same_rows(got, expected)
    assert ok, message
