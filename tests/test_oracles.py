"""Every job with reference SQL returns the same rows as DuckDB running that SQL, on the sample
tables and on the odd tables (nulls, repeated rows and repeated keys)."""

import os

import duckdb
import pytest

from addrforge.plans.oracles import ORACLES
from addrforge.tables import TABLES
from tests.compare import assert_same_rows

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, sql = ORACLES[name]
    actual = job(spark, folder).collect()
    expected = duck.execute(sql).fetchall()
    assert_same_rows(actual, expected, name)
