"""Every job that has reference SQL returns exactly the SQL's rows, on the
regular tables and on the small tables full of nulls, repeats and
repeated keys."""

import os

import pytest

from segmentry.jobs import JOBS
from segmentry.plans import sql
from tests.conftest import data_dir
from tests.oracle import compare

NAMES = sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    compare(JOBS[name](spark, sf001), sf001, sql.load(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, name):
    root = os.path.join(data_dir(), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-row tables")
    compare(JOBS[name](spark, root), root, sql.load(name), allow_empty=True)
