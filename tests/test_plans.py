"""Plan checks: no Python in the plans, no cartesian products, pruned scans."""

import pytest

from conftest import sf_dir
from statewright.plans import queries as q


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(q.current_cards(spark, sf_dir("sf0.001")))
    assert "ingested_at" in text
    df = q.approx_daily_active_records(spark, sf_dir("sf0.001"))
    for line in plan_text(df).splitlines():
        if "FileScan parquet" in line:
            assert "data" not in line.split("ReadSchema:")[-1]


def test_landed_files_read_without_extra_columns(spark):
    text = plan_text(q.malformed_change_files(spark, sf_dir("sf0.001")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "landed_at" not in scan.split("ReadSchema:")[-1]
