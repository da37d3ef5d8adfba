"""The jobs with reference SQL return what DuckDB computes from the same tables."""

import duckdb
import pytest

from shelfspark.oracle import ORACLE_SQL
from shelfspark.plans import queries as Q
from shelfspark.sources.tables import BOOK_CACHE, CACHE_FILES, DETAIL_RESPONSES, ISBN_LINES, LOOKUP_RESPONSES, table_path
from tests.compare import rows_of, same_rows

FOLDERS = ["sf0.001", "odd", "sf0.01"]
TABLES = [ISBN_LINES, LOOKUP_RESPONSES, DETAIL_RESPONSES, BOOK_CACHE, CACHE_FILES]


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, job):
    path = f"{data_dir}/{folder}"
    df = getattr(Q, job)(spark, path)
    expected = duckdb_rows(path, ORACLE_SQL[job])
    if expected:
        assert len(expected[0]) == len(df.columns)
    diff = same_rows(rows_of(df), expected)
    assert not diff, diff
