"""Published tables hold what the queries return; jobs that add to their tables add nothing when rerun."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from conftest import sf_dir
from statewright.operators.quality import broken_rules, checked_events, rule_flags
from statewright.operators.state import load_domain
from statewright.plans import jobs
from statewright.plans import queries as q
from statewright.plans.equivalent_sql import EQUIVALENT_SQL
from statewright.spec import CARDS

JSON = ("data_json", "set_json", "state_json", "payload_json", "old_state_json", "new_state_json")


@pytest.fixture(scope="module")
def root():
    return sf_dir("sf0.001")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


@pytest.mark.parametrize(
    "name",
    ["discover_change_logs", "current_state_tables", "history_tables", "transaction_report", "event_quality_report", "clean_change_logs", "account_timeline"],
)
def test_results_come_from_the_stored_tables(spark, root, scratch_dir, name):
    assert_same(getattr(jobs, name)(spark, root, os.path.join(scratch_dir, name)), duck(root), EQUIVALENT_SQL[name], JSON)


def test_events_are_checked_in_one_exchange(spark, tmp_path):
    log = [
        ("a", "c", 1000, 1, "1970-01-01 00:00:02", True, False),
        ("a", "u", 2000, 2, "1970-01-01 00:00:03", False, True),
        ("a", "x", 2000, 3, "1970-01-01 09:00:00", False, False),
        ("b", "u", 5000, 4, "1970-01-01 00:00:06", True, True),
        ("b", "u", 5000, 4, "1970-01-01 00:00:07", True, True),
    ]
    columns = "id string, op string, ts long, seq long, at string, has_data boolean, has_set boolean"
    spark.createDataFrame(log, columns).selectExpr(
        "id", "op", "ts", "seq", "to_timestamp(at) ingested_at",
        "if(has_data, named_struct('card_id', id), null) data", "if(has_set, named_struct('status', 'ACTIVE'), null) set",
    ).write.parquet(f"{tmp_path}/card_log.parquet")
    dom = load_domain(spark, str(tmp_path), CARDS)
    checked = checked_events(dom)
    assert checked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.seq: r.rules for r in checked.collect()} == {1: None, 2: ["same_ms"], 3: ["late", "no_payload", "same_ms", "unknown_op"], 4: ["both_payloads"]}
    assert rows(checked.selectExpr("seq", "explode(rules)")) == rows(broken_rules(rule_flags(dom)), "seq", "rule")


def test_landing_rerun_adds_nothing(spark, root, scratch_dir):
    expected = q.landing_ingest(spark, root)
    assert rows(jobs.landing_ingest(spark, root, scratch_dir)) == rows(expected)
    logs = {d: rows(spark.read.parquet(os.path.join(scratch_dir, f"{d}_log"))) for d in ("accounts", "cards", "savings_accounts")}
    # The same events land again under other paths and later.
    moved = os.path.join(scratch_dir, "moved")
    files = spark.read.parquet(os.path.join(root, "change_files.parquet"))
    files.withColumn("path", F.concat(F.lit("again/"), "path")).withColumn("landed_at", F.col("landed_at") + F.expr("interval 1 day")).write.parquet(f"{moved}/change_files.parquet")
    for log in ("account_log", "card_log", "savings_log"):
        os.symlink(os.path.join(root, f"{log}.parquet"), os.path.join(moved, f"{log}.parquet"))
    assert rows(jobs.landing_ingest(spark, moved, scratch_dir)) == rows(expected)
    for domain, before in logs.items():
        log = spark.read.parquet(os.path.join(scratch_dir, f"{domain}_log"))
        assert rows(log) == before and {"id", "op", "ts", "data", "set", "seq", "ingested_at"} == set(log.columns)


def test_schema_rerun_adds_nothing(spark, root, scratch_dir):
    first = rows(jobs.payload_schema_changes(spark, root, scratch_dir))
    assert first and rows(jobs.payload_schema_changes(spark, root, scratch_dir)) == first


def test_exports_in_order_give_the_current_state(spark, root, scratch_dir):
    loads = [0, 1743465600000, 1751328000000, 1759276800000, 1790000000000]
    state = {}
    for pair in zip(loads, loads[1:]):
        for r in jobs.current_state_delta(spark, root, scratch_dir, pair).collect():
            assert state.get((r.domain, r.id)) == r.old_state_json and r.new_state_json != r.old_state_json
            state[r.domain, r.id] = r.new_state_json
    dom = q.load_domain(spark, root, q.SAVINGS)
    current = {("savings_accounts", r.id): r.j for r in q.current_state(dom).select("id", dom.state_json().alias("j")).collect()}
    assert current == {k: v for k, v in state.items() if k[0] == "savings_accounts"}
