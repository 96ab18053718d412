"""Each job with a SQL statement of its expected result matches it.

The SQL files beside the plans state, in DuckDB SQL over the raw export
tables, what the jobs return; they are written join-first, as the plain
statement of the rule, so they also check the rewrites the jobs use
(aggregate before join, minimum before bound).
"""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from carestar import jobs
from carestar.schemas import EXPORTS
from tests.conftest import as_multiset, data_dir

SQL_DIR = Path(jobs.__file__).parent / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in EXPORTS:
        con.execute(f"CREATE VIEW raw_{t} AS SELECT * FROM read_parquet('{folder}/raw_{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    path = data_dir(folder)
    expected = duckdb_rows(path, (SQL_DIR / f"{name}.sql").read_text())
    got = getattr(jobs, name)(spark, path).collect()
    assert len(got) == len(expected)
    assert as_multiset(got) == as_multiset(expected)


def test_alert_screen_matches_sql_where_it_finds_alerts(spark):
    """The small folders have no prescription active on the alert date that
    names a recorded allergen; the larger one has, so the screen is checked
    there as well."""
    path = data_dir("sf0.1")
    sql = (SQL_DIR / "active_drug_allergy_alerts.sql").read_text()
    expected = duckdb_rows(path, sql)
    got = jobs.active_drug_allergy_alerts(spark, path).collect()
    assert len(expected) > 0
    assert as_multiset(got) == as_multiset(expected)
