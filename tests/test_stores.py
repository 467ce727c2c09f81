"""Streaming handlers that stop at any write and start again end with the batch answer."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from sample import write_sample
from statewright.session import exists, stored, temporary_tables

BATCHES = 3


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_sample(spark, str(tmp_path_factory.mktemp("sample")))


def batches(log):
    """Events out of order over the batches, with a copy of every third event in a later one."""
    late = log.withColumn("ingested_at", F.col("ingested_at") + F.expr("interval 1 day"))
    return [
        log.where(F.col("seq") % BATCHES == 2 - i).unionByName(late.where((F.col("seq") % BATCHES == 2) & F.lit(i == 2)))
        for i in range(BATCHES)
    ]


def same(found, wanted):
    assert sorted(found.columns) == sorted(wanted.columns)
    rows = [Counter(map(str, df.select(*sorted(wanted.columns)).collect())) for df in (found, wanted)]
    assert rows[0] == rows[1] and rows[1]


def test_tables_on_the_way_go_once_their_block_ends(spark):
    before = stored(spark, spark.range(3), "kept")
    with temporary_tables(spark):
        outer = stored(spark, spark.range(4), "outer")
        with temporary_tables(spark):
            inner = stored(spark, spark.range(5), "inner")
            assert inner.count() == 5
        assert outer.count() == 4 and not exists(spark, inner.inputFiles()[0])
    assert before.count() == 3 and not exists(spark, outer.inputFiles()[0])
