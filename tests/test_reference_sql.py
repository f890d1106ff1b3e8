"""Every job compared with the SQL that states what it returns, on the shared test tables."""

from __future__ import annotations

import pytest

from compare import compare, duck_connection, duck_rows, spark_rows
from mixprep import jobs
from mixprep.reference_sql import REFERENCE_SQL

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} not present")
    return str(path), duck_connection(str(path))


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, folder, name):
    root, con = folder
    got = spark_rows(getattr(jobs, name)(spark, root))
    want = duck_rows(con, REFERENCE_SQL[name])
    assert compare(got, want) is None, compare(got, want)
