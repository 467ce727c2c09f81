"""Landed files with unforeseen fields against plain-Python readings of the rules; all files are made up."""

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from statewright.operators.fields import field_history
from statewright.operators.scan import Skew
from statewright.plans import warehouse
from statewright.sources import landing, open_schema

FAR = dt.datetime(2999, 12, 31)
START = dt.datetime(2025, 3, 1)
VALUES = [None, 1, 1.0, 2.5, "1", "", True, {}, {"b": 1}, {"b": 1.0, "c": {"d/e": [1, None], "f~": "x"}}, {"b": None}, [], [1, 2], 10**20]
NAMES = ["plain", "with.dot", "Plain", "it's", "a/b~c"]


def made_up_files(seed, count=160):
    rnd, out = random.Random(seed), []
    kinds = {"accounts": ["a1", "a2", "a3"], "cards": ["c1", "c2"], "savings_accounts": ["s1", "s2"]}
    for i in range(count):
        domain = rnd.choice(list(kinds))
        payload = {n: rnd.choice(VALUES) for n in rnd.sample(NAMES, rnd.randrange(0, 4))}
        if rnd.random() < 0.6:
            payload["card_id"] = rnd.choice(["K1", "K2", "", None])
        if rnd.random() < 0.6 and domain != "cards":
            payload["savings_account_id"] = rnd.choice(["S1", "S2", ""])
        event = {"id": rnd.choice(kinds[domain]), "op": "u", "ts": 1000 * rnd.randrange(0, 60) + rnd.choice([0, 0, 7]), rnd.choice(["data", "set", "set"]): payload}
        body = json.dumps(event, indent=rnd.choice([None, 2]))
        if rnd.random() < 0.06:
            body = rnd.choice([body[:-2], "", f"[{body}]", body.replace('"op"', '"po"')])
        out.append((f"landing/{domain}/{rnd.randrange(10**6):06}-{i}.json", domain, body, START + dt.timedelta(seconds=rnd.randrange(1000))))
        if rnd.random() < 0.1:
            out.append((out[-1][0].replace(".json", "-retry.json"), domain, body, START + dt.timedelta(seconds=rnd.randrange(1000))))
    return out


def frame(spark, files):
    return spark.createDataFrame(files, "path string, domain string, body string, landed_at timestamp").repartition(3)


def read(body):
    try:
        e = json.loads(body)
    except ValueError:
        return None
    ok = isinstance(e, dict) and e.get("id") and "op" in e and isinstance(e.get("data"), dict) != isinstance(e.get("set"), dict)
    return e if ok else None


def histories(files):
    """``{domain: {id: [(ts, path, state), ...]}}`` with copies of an event at the smallest path."""
    first = {}
    for path, domain, body, _ in sorted(files, reverse=True):
        if e := read(body):
            payload = e.get("data", e.get("set"))
            first[domain, e["id"], e["op"], e["ts"], repr(norm(payload))] = (path, "data" in e, payload)
    out = defaultdict(lambda: defaultdict(list))
    for (domain, rid, _, ts, _), (path, create, payload) in sorted(first.items(), key=lambda x: (x[0][3], x[1][0])):
        h = out[domain][rid]
        state = dict(h[-1][2]) if h else {}
        if not create or not h:
            state |= {k: v for k, v in payload.items() if v is not None}
        h.append((ts, path, state))
    return out


def norm(v):
    """Equal for JSON values that are equal, numbers by their value."""
    if isinstance(v, dict):
        return ("object", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if isinstance(v, list):
        return ("array", tuple(map(norm, v)))
    return ("number", float(v)) if isinstance(v, (int, float)) and not isinstance(v, bool) else (type(v).__name__, v)


def leaves(v, at=""):
    for k, x in v.items():
        here = f"{at}/{k.replace('~', '~0').replace('/', '~1')}"
        if isinstance(x, dict) and x:
            yield from leaves(x, here)
        elif x is not None:
            yield here, x


@pytest.mark.parametrize("seed,skew", [(1, Skew()), (2, Skew(min_events=5, chunk_events=16))])
def test_field_history(spark, seed, skew):
    files = made_up_files(seed)
    want = set()
    for domain, records in histories(files).items():
        for rid, history in records.items():
            last = {ts: dict(leaves(state)) for ts, _, state in history}
            open_, times = {}, sorted(last)
            for ts in times:
                for field in [f for f, (_, v) in open_.items() if f not in last[ts] or norm(last[ts][f]) != norm(v)]:
                    since, v = open_.pop(field)
                    want.add((domain, rid, field, since, ts, norm(v)))
                for field, v in last[ts].items():
                    open_.setdefault(field, (ts, v))
            want |= {(domain, rid, f, since, None, norm(v)) for f, (since, v) in open_.items()}
    events = landing.distinct_events(landing.parse_files(frame(spark, files)))
    got = [(*r[:5], norm(json.loads(r.value_json))) for r in field_history(events, skew).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def json_kind(v):
    if isinstance(v, bool):
        return "boolean"
    return {int: "long", float: "double", str: "string", list: "array", dict: "object"}[type(v)]


def every_field(v, at=""):
    for k, x in v.items():
        here = f"{at}/{k.replace('~', '~0').replace('/', '~1')}"
        if x is not None:
            yield here, json_kind(x)
        if isinstance(x, dict):
            yield from every_field(x, here)


def test_schema_grows_with_each_batch_of_files(spark, scratch_dir):
    files, want, schema = made_up_files(3), [], {}
    for path, domain, body, landed in sorted(files, key=lambda f: (f[3], f[0])):
        e = read(body)
        for field, kind in every_field(e.get("data", e.get("set"))) if e else ():
            old = schema.get((domain, field))
            new = kind if old in (None, kind) else "double" if {old, kind} == {"long", "double"} else "string"
            if new != old:
                schema[domain, field] = new
                want.append((domain, field, new, old, path, landed))
    store = os.path.join(scratch_dir, "schema")
    files.sort(key=lambda f: f[2])
    open_schema.add_files(spark, frame(spark, files[:70]), store, 0)
    # The second batch holds the files of the first as well, which are not parsed again: their text is gone.
    again = [(p, d, "", t) for p, d, _, t in files[:70]]
    open_schema.add_files(spark, frame(spark, again + files[70:]), store, 1)
    types = open_schema.read_parts(spark, f"{store}/types")
    assert sorted(map(tuple, open_schema.schema_changes(types).collect()), key=repr) == sorted(want, key=repr)


def in_force(history, second):
    past = [(ts // 1000, state) for ts, _, state in history if ts // 1000 <= second]
    return past[-1] if past else None


def test_warehouse_from_a_folder_of_files(spark, scratch_dir):
    files, folder, out = made_up_files(4, 260), os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "out")
    for path, domain, body, _ in files:
        os.makedirs(os.path.join(folder, domain), exist_ok=True)
        with open(os.path.join(folder, domain, os.path.basename(path)), "w") as f:
            f.write(body or "\n")  # Spark does not read files without any byte
    all_histories, want = histories(files), {}
    children = (("card_id", all_histories["cards"]), ("savings_account_id", all_histories["savings_accounts"]))
    for account, history in all_histories["accounts"].items():
        times = {ts // 1000 for ts, _, _ in history}
        for key, records in children:
            for h in records.values():
                for second in {ts // 1000 for ts, _, _ in h}:
                    own, state = in_force(history, second), in_force(h, second)[1]
                    if own and own[1].get(key) and own[1][key] == state.get(key):
                        times.add(second)
        for second in times:
            own, sides = in_force(history, second)[1], []
            for key, records in children:
                held = [(*in_force(h, second), rid) for rid, h in records.items() if in_force(h, second)]
                held = [(start, rid, state) for start, state, rid in held if own.get(key) and state.get(key) == own[key]]
                sides += max(held, key=lambda x: x[:2])[1:] if held else (None, None)
            want[account, second] = tuple(map(norm, (own, *sides)))
    table = warehouse.build_from_folder(spark, folder, out)
    state = lambda text: norm(None if text is None else json.loads(text))
    rows = table.select("acc_id", F.unix_seconds("valid_from"), "acc_state_json", "card_rec_id", "card_state_json", "sav_id", "sav_state_json").collect()
    assert {(r[0], r[1]): (state(r[2]), norm(r[3]), state(r[4]), norm(r[5]), state(r[6])) for r in rows} == want and len(rows) == len(want)

    read_back = lambda name: spark.read.parquet(os.path.join(out, name))
    assert {os.path.basename(r.path) for r in read_back("quarantine").collect()} == {os.path.basename(p) for p, _, b, _ in files if not read(b)}
    for domain, records in all_histories.items():
        assert {r.id: state(r.state_json) for r in read_back(f"current_{domain}").collect()} == {rid: norm(h[-1][2]) for rid, h in records.items()}
        got = sorted((r.id, r.ts, state(r.state_json)) for r in read_back(f"{domain}_history").collect())
        assert got == sorted((rid, ts, norm(s)) for rid, h in records.items() for ts, _, s in h)
        assert read_back(f"{domain}_events").count() == len(got)
    columns = read_back("accounts_events").columns
    assert "set_it's" in columns and {"data_plain", "data_Plain"} & set(columns) and {"data_plain_", "data_Plain_"} & set(columns)
    again = warehouse.build_from_folder(spark, folder, out)
    assert again.count() == len(rows)
