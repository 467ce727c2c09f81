"""Landed files against a plain-Python reading of the rules; estimates against exact counts."""

import json
from collections import Counter

import pytest

from compare import duck
from conftest import sf_dir
from statewright.plans import queries as q


def check(body):
    """Reference validation of one landed file: (reason or None, parsed object)."""
    text = body[1:] if body.startswith("﻿") else body
    text = text.strip(" \t\r\n")
    if text == "":
        return "empty", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if not (isinstance(obj.get("id"), str) and obj["id"] != ""):
        return "bad_id", None
    ts = obj.get("ts")
    if not (isinstance(ts, int) and not isinstance(ts, bool)):
        return "bad_ts", None
    if not isinstance(obj.get("op"), str):
        return "bad_op", None
    if isinstance(obj.get("data"), dict) == isinstance(obj.get("set"), dict):
        return "bad_payload", None
    return None, obj


@pytest.fixture(scope="module")
def files():
    return duck(sf_dir("sf0.01")).execute("select path, domain, body, landed_at from change_files").fetchall()


def test_malformed_reasons(spark, files):
    want = {p: check(b)[0] for p, _, b, _ in files if check(b)[0]}
    got = {r.path: r.reason for r in q.malformed_change_files(spark, sf_dir("sf0.01")).collect()}
    assert got == want


def test_parsed_envelopes(spark, files):
    rows = {r.path: r for r in q.parse_change_files(spark, sf_dir("sf0.01")).collect()}
    for p, _, body, _ in files:
        reason, obj = check(body)
        r = rows[p]
        assert r.valid == (reason is None)
        if obj is not None:
            section = "data" if isinstance(obj.get("data"), dict) else "set"
            assert (r.id, r.op, r.ts, r.is_create) == (obj["id"], obj["op"], obj["ts"], section == "data")
            assert json.loads(r.payload_json) == obj[section]


def test_schema_profile(spark, files):
    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, str):
            return "string"
        if isinstance(v, dict):
            return "object"
        if isinstance(v, list):
            return "array"
        return "integer" if isinstance(v, int) else "fraction"

    want = Counter()
    for _, dom, body, _ in files:
        _, obj = check(body)
        if obj is not None:
            section = "data" if isinstance(obj.get("data"), dict) else "set"
            for k, v in obj[section].items():
                want[(dom, section, k, kind(v))] += 1
    got = Counter(
        {(r.domain, r.section, r.field, r.json_type): r.files for r in q.payload_schema_profile(spark, sf_dir("sf0.01")).collect()}
    )
    assert got == want


def test_ingest_and_state(spark, files):
    events = {}
    for p, dom, body, landed in sorted(files, key=lambda f: (f[3], f[0])):
        _, obj = check(body)
        if obj is None:
            continue
        section = "data" if isinstance(obj.get("data"), dict) else "set"
        key = (dom, obj["id"], obj["op"], obj["ts"], json.dumps(obj[section], sort_keys=True))
        events.setdefault(key, (p, section == "data", obj[section]))
    got = Counter(
        (r.domain, r.id, r.op, r.ts, json.dumps(json.loads(r.payload_json), sort_keys=True), r.path)
        for r in q.landing_ingest(spark, sf_dir("sf0.01")).collect()
    )
    assert got == Counter((*k, v[0]) for k, v in events.items())
    records = {}
    for k, (p, is_create, payload) in events.items():
        records.setdefault((k[0], k[1]), []).append((k[3], p, is_create, payload))
    want = {}
    for rk, evs in records.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        state = {a: b for a, b in evs[0][3].items() if b is not None} if evs[0][2] else {}
        for _, _, is_create, payload in evs:
            if not is_create:
                state.update({a: b for a, b in payload.items() if b is not None})
        want[rk] = (max(e[0] for e in evs), state)
    got_state = {
        (r.domain, r.id): (r.last_ts, json.loads(r.state_json)) for r in q.landing_current_state(spark, sf_dir("sf0.01")).collect()
    }
    assert got_state == want


def test_daily_active_estimates(spark):
    root = sf_dir("sf0.01")
    exact = {
        (d, str(day)): n
        for d, day, n in duck(root).execute(
            "SELECT 'accounts', CAST(make_timestamp((ts//86400000)*86400000000) AS DATE), count(DISTINCT id) "
            "FROM account_log GROUP BY ALL UNION ALL "
            "SELECT 'cards', CAST(make_timestamp((ts//86400000)*86400000000) AS DATE), count(DISTINCT id) "
            "FROM card_log GROUP BY ALL UNION ALL "
            "SELECT 'savings_accounts', CAST(make_timestamp((ts//86400000)*86400000000) AS DATE), count(DISTINCT id) "
            "FROM savings_log GROUP BY ALL"
        ).fetchall()
    }
    got = {(r.domain, str(r.day)): r.records_estimate for r in q.approx_daily_active_records(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_frequent_records(spark):
    root = sf_dir("sf0.01")
    con = duck(root)
    got = {(r.domain, r.id): r.share_estimate for r in q.frequent_records(spark, root).collect()}
    for d, t in (("accounts", "account_log"), ("cards", "card_log"), ("savings_accounts", "savings_log")):
        shares = dict(
            con.execute(
                f"SELECT id, count(DISTINCT seq) / (SELECT count(DISTINCT seq) FROM {t}) FROM {t} GROUP BY id"
            ).fetchall()
        )
        for rid, share in shares.items():
            if share >= 0.01:
                assert (d, rid) in got
            if share < 0.005:
                assert (d, rid) not in got
            if (d, rid) in got:
                assert abs(got[(d, rid)] - share) <= 0.1 * share


@pytest.mark.parametrize("junk", ["x", "]", "}", "]]", "}}", ",", ', "a": 1', "{}", "1", "] ["])
def test_text_after_the_event_is_not_json(spark, junk):
    """The events are made up for this test."""
    from statewright.sources.landing import parse_files

    body = '{"id": "acc-1", "op": "c", "ts": 5, "data": {"name": "A"}}'
    rows = [("a", "accounts", body + "\n", None), ("b", "accounts", body + junk, None)]
    files = spark.createDataFrame(rows, "path string, domain string, body string, landed_at timestamp")
    assert {r.path: r.reason for r in parse_files(files).collect()} == {"a": None, "b": "not_json"}


def test_json_lines_keep_every_event(spark, tmp_path):
    """Five made-up events in one file, one of them twice."""
    from statewright.sources.logs import read_json_log

    lines = ['{"id": "acc-1", "op": "u", "ts": %d, "set": {"name": "N%d"}}' % (t, t) for t in (1, 1, 2, 3, 4, 5)]
    (tmp_path / "events.json").write_text("\n".join(lines))
    log = read_json_log(spark, str(tmp_path), multiline=False)
    assert log.select("seq").distinct().count() == 5


def test_long_chains_are_one_component(spark):
    from statewright.operators.components import connected_components

    links = spark.range(500).selectExpr("id as a", "id + 1 as b").unionAll(spark.createDataFrame([(900, 901), (7, 7), (8, None)], "a long, b long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{n: 0 for n in range(501)}, 900: 900, 901: 900}
