"""Run every job on empty input tables, as in a new deployment."""

import pytest

from tallyfold.plans.catalog import JOBS
from tests.dataset import Dataset


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> Dataset:
    return Dataset.build(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.slow
@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert JOBS[name](spark, empty.path).collect() == []
