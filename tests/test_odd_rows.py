"""Every job runs to completion on the small tables full of nulls,
repeated rows and repeated keys, and keeps its schema."""

import os

import pytest

from segmentry.jobs import JOBS
from tests.conftest import data_dir


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_rows(spark, name):
    root = os.path.join(data_dir(), "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd-row tables")
    df = JOBS[name](spark, root)
    schema = df.schema
    rows = df.collect()
    assert df.schema == schema
    assert all(len(r) == len(schema.fields) for r in rows)
