"""Each job that has an independent SQL statement must return the same rows."""

import pytest

from payrecon.catalog import JOBS
from payrecon.oracles import sql_files, sql_for
from tests.compare import assert_same_rows

NAMES = sorted(sql_files())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_mid, name):
    df = JOBS[name](spark, sf_mid)
    assert_same_rows(df, sql_for(name), sf_mid)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = JOBS[name](spark, odd)
    assert_same_rows(df, sql_for(name), odd)
