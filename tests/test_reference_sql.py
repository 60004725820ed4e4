"""Each job with reference SQL returns the same rows as DuckDB on the samples."""

import datetime
import decimal
import glob
import math
import os

import duckdb
import pytest

from souk import jobs
from souk.operators.reference_sql import reference_sql

SQL = reference_sql()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/raw_*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return folder, con


@pytest.mark.parametrize("job", sorted(SQL))
def test_job_matches_reference_sql(spark, sample, job):
    folder, con = sample
    result = getattr(jobs, job)(spark, folder)
    expected = con.sql(SQL[job])
    assert result.columns == expected.columns
    assert _rows(result.collect()) == _rows(expected.fetchall())
