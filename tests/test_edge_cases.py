"""State rules on small made-up logs, checked against a plain sequential fold."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from statewright.operators.arrivals import arrival_ranks, daily_delays, mark_overtaken, overtaken
from statewright.operators.scan import Fill, Skew, hot_keys, in_chunks, ordered_scan, staged
from statewright.operators.state import current_state, domain_from_log, versions
from statewright.sources.logs import read_log
from statewright.spec import CARDS, DomainSpec

SCHEMA = (
    "id string, op string, ts bigint, data struct<card_id:string, credit_used:bigint, status:string>, "
    "set struct<credit_used:double, status:string>, seq bigint, ingested_at timestamp"
)


def t(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)


def fold(rows):
    """Reference: apply events in (ts, seq) order, one record at a time."""
    out = {}
    first = {}
    for rid, op, ts, data, patch, seq, _ in sorted(rows, key=lambda r: (r[0], r[2], r[5])):
        if rid not in first:
            first[rid] = True
            out[rid] = dict((k, float(v) if k == "credit_used" and v is not None else v) for k, v in (data or {}).items() if v is not None)
        for k, v in (patch or {}).items():
            if v is not None:
                out[rid][k] = v
        out[rid] = dict(out[rid])
    return out


def test_state_rules(spark):
    # Made-up card events covering: update before create, second create, null
    # patch, "" and 0 as values, equal ts ordered by seq, unknown op, no payload.
    rows = [
        ("u1", "u", 1000, None, {"credit_used": 5.0, "status": None}, 1, t(1000)),
        ("u1", "c", 2000, {"card_id": "X", "credit_used": 9, "status": "PENDING"}, None, 2, t(2000)),
        ("c1", "c", 1000, {"card_id": "K", "credit_used": 0, "status": "PENDING"}, None, 3, t(1000)),
        ("c1", "u", 1500, None, {"credit_used": None, "status": ""}, 4, t(1500)),
        ("c1", "u", 1500, None, {"credit_used": 0.0, "status": None}, 5, t(1500)),
        ("c1", "r", 1600, None, None, 6, t(1600)),
        ("c1", None, 1700, None, {"credit_used": 12.5, "status": None}, 7, t(1700)),
    ]
    dom = domain_from_log(CARDS, spark.createDataFrame(rows, SCHEMA))
    cur = {r.id: r.asDict() for r in current_state(dom).collect()}
    assert cur["u1"]["credit_used"] == 5.0 and cur["u1"]["card_id"] is None
    assert cur["c1"]["status"] == "" and cur["c1"]["credit_used"] == 12.5 and cur["c1"]["card_id"] == "K"
    v = {r.seq: r for r in versions(dom).collect()}
    assert v[6].status == "" and v[6].credit_used == 0.0
    assert v[4].eff_from == v[4].eff_to == v[5].eff_from
    assert v[7].is_current == 1 and v[2].is_current == 1 and v[1].is_current == 0


def test_log_without_updates(spark):
    rows = [("c1", "c", 1000, {"card_id": "K", "credit_used": 0, "status": "PENDING"}, 1, t(1000))]
    log = spark.createDataFrame(
        rows, "id string, op string, ts bigint, data struct<card_id:string, credit_used:bigint, status:string>, "
        "seq bigint, ingested_at timestamp"
    )
    dom = domain_from_log(CARDS, log)
    assert versions(dom).select("card_id", "status").collect()[0].asDict() == {"card_id": "K", "status": "PENDING"}


def test_copies_keep_first_arrival(spark):
    # The later copy of seq 2 carries another patch; the first arrival counts.
    rows = [
        ("c1", "c", 1000, {"card_id": "K", "credit_used": 0, "status": "PENDING"}, None, 1, t(1000)),
        ("c1", "u", 2000, None, {"credit_used": 7.0, "status": None}, 2, t(3000)),
        ("c1", "u", 2000, None, {"credit_used": 8.0, "status": None}, 2, t(9000)),
        ("c1", "u", 2000, None, {"credit_used": 7.0, "status": None}, 2, t(3000)),
    ]
    dom = domain_from_log(CARDS, spark.createDataFrame(rows, SCHEMA))
    assert current_state(dom).collect()[0].credit_used == 7.0
    assert versions(dom).count() == 2


@pytest.mark.parametrize("seed", [1, 2])
def test_split_scan_equals_plain_scan(spark, seed):
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for rid, n in (("hot", 400), ("a", 7), ("b", 1), ("c", 30)):
        for _ in range(n):
            seq += 1
            ts = rnd.randrange(0, 10_000)
            if rnd.random() < 0.05:
                data = {"card_id": rid.upper(), "credit_used": rnd.randrange(5), "status": "PENDING"}
                rows.append((rid, "c", ts, data, None, seq, t(ts)))
            else:
                patch = {"credit_used": rnd.choice([None, float(rnd.randrange(9))]), "status": rnd.choice([None, "A", "", "C"])}
                rows.append((rid, "u", ts, None, patch, seq, t(ts)))
    rnd.shuffle(rows)
    log = spark.createDataFrame(rows, SCHEMA).repartition(5)
    dom = domain_from_log(CARDS, log, Skew(min_events=100, chunk_events=37))
    fills = [Fill(f.name, f.set_col, f.data_col if f.in_data else None) for f in dom.fields]
    plain = ordered_scan(dom.events, "id", ["ts", "seq"], fills, None, before=True, neighbours=("ts", "seq"))
    split = ordered_scan(
        dom.events, "id", ["ts", "seq"], fills, hot_keys(dom.raw, "id", ["ts", "seq"], dom.skew), before=True,
        neighbours=("ts", "seq"),
    )
    cols = ["seq", "_pos", "prev_ts", "next_ts", "next_seq", *[f.name for f in dom.fields], *[f.name + "__before" for f in dom.fields]]
    a = sorted(tuple(r) for r in plain.select(*cols).collect())
    b = sorted(tuple(r) for r in split.select(*cols).collect())
    assert a == b
    states = {r.id: r for r in versions(dom).where("is_current = 1").collect()}
    want = fold(rows)
    for rid, st in want.items():
        got = states[rid].asDict()
        assert {k: got[k] for k in st} == st
        assert all(got[k] is None for k in ("card_id", "credit_used", "status") if k not in st)


def test_every_hot_key_is_split(spark):
    df = spark.range(0, 5000).select((F.col("id") % 50).cast("string").alias("id"), F.col("id").alias("ts"))
    hot = hot_keys(df, "id", ["ts"], Skew(min_events=10, chunk_events=5))
    assert hot.count() == 50


def test_a_record_within_one_millisecond_is_split(spark):
    """A bulk load gives all events of a record one ts; seq still tells them apart."""
    df = spark.range(0, 20_000).select(F.lit("bulk").alias("id"), F.lit(5).alias("ts"), F.col("id").alias("seq"))
    chunks = in_chunks(df, "id", hot_keys(df, "id", ["ts", "seq"], Skew(min_events=1000, chunk_events=1000))).groupBy("_chunk")
    sizes = chunks.agg(F.count("*").alias("n"), F.min("seq").alias("first"), F.max("seq").alias("last")).orderBy("_chunk").collect()
    assert 10 < len(sizes) < 40 and max(r.n for r in sizes) < 3000
    assert all(a.last < b.first for a, b in zip(sizes, sizes[1:]))


def test_configured_record_key(spark):
    # Made-up events whose records are told apart by "number" instead of "id".
    rows = [
        ("n1", "c", 1000, {"card_id": "K", "credit_used": 0, "status": "PENDING"}, None, 1, t(1000)),
        ("n2", "u", 1500, None, {"credit_used": 3.0, "status": None}, 2, t(1500)),
        ("n1", "u", 2000, None, {"credit_used": 7.0, "status": None}, 3, t(2000)),
    ]
    log = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("id", "number")
    dom = domain_from_log(DomainSpec("cards", "card_log", "number", ("card_id",)), log)
    assert {r.id: r.credit_used for r in current_state(dom).collect()} == {"n1": 7.0, "n2": 3.0}
    assert {r.seq: r.event_no for r in versions(dom).collect()} == {1: 1, 3: 2, 2: 1}


def test_history_moves_events_once(spark):
    rows = [("c1", "u", 1000 + i, None, {"credit_used": float(i), "status": None}, i, t(1000)) for i in range(5)]
    plan = versions(domain_from_log(CARDS, spark.createDataFrame(rows, SCHEMA)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_split_history_moves_payloads_once(spark):
    """Copies are removed where the chunks are scanned; only sums over chunks move besides."""
    rows = [("c1", "u", 1000 + i, None, {"credit_used": float(i), "status": None}, i, t(1000)) for i in range(40)]
    dom = domain_from_log(CARDS, spark.createDataFrame(rows, SCHEMA), Skew(min_events=10, chunk_events=16))
    plan = versions(dom)._jdf.queryExecution().optimizedPlan().toString()
    assert dom.hot() is not None and plan.count("RepartitionByExpression") == 2  # the scan, and the sums over hot rows


def test_rows_between_steps_are_compressed(spark, scratch_dir):
    """Long equal texts of many rows take little disk on their way to the next step."""
    rows = staged(spark.range(20_000).select("id", F.repeat(F.lit("made-up text "), 20).alias("text")), Skew())
    folder = rows.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    folder = "/" + folder.lstrip("/")
    assert rows.count() == 20_000 and sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder)) < 1_000_000


def test_daily_delays_count_overtaken_events(spark):
    # Made-up arrivals on one day: events 1 and 2 came after event 3, event 5 shares its arrival with event 4.
    arrived = {1: 90_000, 2: 50_000, 3: 40_000, 4: 95_000, 5: 95_000}
    rows = [("c1", "u", 1000 * seq, None, None, seq, t(at)) for seq, at in arrived.items()]
    for skew in (Skew(), Skew(min_events=2, chunk_events=1)):
        dom = domain_from_log(CARDS, spark.createDataFrame(rows, SCHEMA), skew)
        day = daily_delays(mark_overtaken(dom.events, dom.hot()), "cards").collect()
        # Delays of the two overtaken events: 89,000 and 48,000 ms.
        assert [(r.events, r.overtaken, r.median_delay_ms) for r in day] == [(5, 2, 68_500.0)]


@pytest.fixture()
def settings(spark):
    """Set session settings for one test."""
    before = {}

    def change(name, value):
        before.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_overtaken_events_are_counted_for_many_records_at_once(spark, settings):
    # Made-up arrivals of records with 1 to 40 events; batches of 7 rows end within records.
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(5)
    rows = [(f"c{n}", "u", 1000 * rng.randrange(20), None, None, 100 * n + i, t(1000 * rng.randrange(30))) for n in range(1, 41) for i in range(n)]
    expected = {}
    for a in rows:
        n = sum(b[0] == a[0] and (b[2], b[5]) > (a[2], a[5]) and b[6] < a[6] for b in rows)
        if n:
            expected[a[5]] = n
    for skew in (Skew(), Skew(min_events=20, chunk_events=8)):
        dom = domain_from_log(CARDS, spark.createDataFrame(rows, SCHEMA), skew)
        found = overtaken(arrival_ranks(dom.events, "cards", skew), skew)
        assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().executedPlan().toString()  # one call for each record
        assert {r.seq: r.overtaken for r in found.collect()} == expected


def test_merged_partitions_stay_small_enough_to_sort(spark, settings, scratch_dir):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/card_log.parquet")
    read_log(spark, scratch_dir, CARDS)
    settings("spark.sql.shuffle.partitions", "64")
    settings("spark.sql.adaptive.coalescePartitions.minPartitionNum", "1")
    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("a"), F.xxhash64("id", F.lit(1)).alias("b")).repartition("a")
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    # Together they are far below Spark's 64 MB, which would put all rows into one partition.
    assert sum(sizes) == 2_000_000 and max(sizes) < 500_000
