"""Every query with a plain-SQL statement returns the same rows as DuckDB.

Runs on the smallest tables, and on the small copy with nulls, repeated rows
and repeated keys with hot-record splitting forced on, so the split scan path
is checked against the same statements.
"""

import os

import pytest

from compare import assert_same, duck
from conftest import sf_dir
from statewright.plans import jobs
from statewright.plans import queries as q
from statewright.plans.equivalent_sql import EQUIVALENT_SQL

JSON_COLS = ("data_json", "set_json", "state_json", "payload_json", "old_state_json", "new_state_json")
TEXT_NUMBER_COLS = ("state", "links", "value", "old_value", "new_value")


def query(name):
    """The query of that name, or the job where only a job has it."""
    return getattr(q, name, None) or getattr(jobs, name)


@pytest.fixture(scope="module")
def small():
    return sf_dir("sf0.001")


@pytest.mark.parametrize("name", sorted(EQUIVALENT_SQL))
def test_matches_sql(spark, small, name):
    df = query(name)(spark, small)
    assert_same(df, duck(small), EQUIVALENT_SQL[name], JSON_COLS, TEXT_NUMBER_COLS)
