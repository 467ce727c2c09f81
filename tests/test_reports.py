"""Owners of instruments, daily totals, restated values and shortened logs against plain replays of made-up logs."""

import random

import pytest
from pyspark.sql import functions as F

from statewright.operators import  totals
from statewright.operators.scan import Skew
from statewright.operators.state import domain_from_log
from statewright.spec import SAVINGS

DAY = 86_400_000


def savings(spark, rows, skew=Skew()):
    """Made-up events ``(id, ts, first balance, new balance, seq, arrival in milliseconds)``."""
    df = spark.createDataFrame(rows, "id string, ts long, d double, s double, seq long, arrived long").repartition(3)
    payload = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("balance")))
    df = df.select("id", F.lit("u").alias("op"), "ts", payload("d").alias("data"), payload("s").alias("set"), "seq", F.timestamp_millis("arrived").alias("ingested_at"))
    return domain_from_log(SAVINGS, df, skew)


def made_up_balances(seed, days=4, count=120):
    rnd = random.Random(seed)
    rows = []
    for seq in range(count):
        ts = rnd.choice([rnd.randrange(0, days * DAY), rnd.randrange(0, days) * DAY])  # some at a day's first instant
        value = rnd.choice([0.0, 0.1, -5.25, 1e9, float("nan"), float("inf"), None])
        create = rnd.random() < 0.3
        rows.append((f"s{rnd.randrange(4)}", ts, value if create else None, None if create else value, seq, ts + rnd.choice([0, DAY // 2, 3 * DAY])))
    return rows


def balances(rows, before):
    """Balance of each record after its last event before a time."""
    state = {}
    for rid, ts, first, new, _, _ in sorted(rows, key=lambda r: (r[1], r[4])):
        if ts < before:
            state[rid] = new if new is not None else state.get(rid, first)
    return state


@pytest.mark.parametrize("skew", [Skew()])
def test_daily_totals_at_every_instant(spark, skew):
    rows = made_up_balances(5)
    days = [F.date_from_unix_date(F.lit(d)) for d in (1, 6)]  # events before the first day count, the last days have none
    got = totals.daily_positions(totals.value_moves(savings(spark, rows, skew), "balance"), ["savings_accounts", "none"], *days)
    found = {(r.domain, r.d): (r.closing, r.lowest, r.highest) for r in got.select("*", F.unix_date("day").alias("d")).collect()}
    assert len(found) == 12
    at = lambda t: round(sum(v for v in balances(rows, t + 1).values() if v is not None and abs(v) < float("inf")), 2)
    for day in range(1, 7):
        seen = [at(t) for t in {day * DAY, (day + 1) * DAY - 1, *(r[1] for r in rows if r[1] // DAY == day)}]
        assert found["savings_accounts", day] == (at((day + 1) * DAY - 1), min(seen), max(seen))
        assert found["none", day] == (0, 0, 0)
