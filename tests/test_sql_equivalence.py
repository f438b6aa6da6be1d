"""Every job with a SQL statement returns what the statement returns, on two feed folders."""

import os

import pytest

from compare import assert_same
from vidlake.plans import jobs
from vidlake.plans.sql import available, statement

NAMES = available()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, path), path, statement(name))
