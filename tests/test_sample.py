"""Golden results on the 24 documented sample events."""

import json

import pytest

from sample import write_sample
from statewright.plans import queries as q


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_sample(spark, str(tmp_path_factory.mktemp("sample")))


def test_current_states(spark, root):
    acc = {r.id: r for r in q.current_accounts(spark, root).collect()}
    assert acc["a1globalid"].last_ts == 1579163400000
    assert acc["a1globalid"].address == "Jakarta" and acc["a1globalid"].card_id == "c2"
    assert acc["a1globalid"].savings_account_id == "sa1" and acc["a1globalid"].phone_number == "87654321"
    cards = {r.id: r for r in q.current_cards(spark, root).collect()}
    assert (cards["c1globalid"].status, cards["c1globalid"].credit_used) == ("CLOSED", 0)
    assert (cards["c2globalid"].status, cards["c2globalid"].credit_used) == ("ACTIVE", 37000)
    sav = q.current_savings(spark, root).collect()[0]
    assert (sav.balance, sav.interest_rate_percent, sav.last_ts) == (33000.0, 4.0, 1579505400000)
    joined = q.current_state_tables(spark, root).collect()
    assert [(r.acc_id, r.card_rec_id, r.sav_id) for r in joined] == [("a1globalid", "c2globalid", "sa1globalid")]


def test_histories_and_joins(spark, root):
    assert q.account_history(spark, root).count() == 7
    assert q.card_history(spark, root).count() == 9
    assert q.savings_history(spark, root).count() == 8
    cards = sorted((r.card_id, str(r.eff_from)) for r in q.same_start_card_pairs(spark, root).collect())
    assert cards == [("c1", "2020-01-02 01:00:00"), ("c2", "2020-01-16 08:30:00")]
    assert q.same_start_savings_pairs(spark, root).count() == 2
    assert q.overlapping_card_versions(spark, root).count() == 9
    assert q.overlapping_savings_versions(spark, root).count() == 11


def test_state_json_and_maps(spark, root):
    h = {r.seq: json.loads(r.state_json) for r in q.history_tables(spark, root).collect()}
    assert h[1006] == {
        "account_id": "a1", "address": "Jakarta", "card_id": "c2", "email": "anthony@anotherbank.com",
        "name": "Anthony", "phone_number": "87654321", "savings_account_id": "sa1",
    }
    assert h[3002]["interest_rate_percent"] == 3.0 and h[3002]["balance"] == 15000.0


def test_json_event_folder(spark, tmp_path):
    """The sample written as one pretty-printed JSON file per event reads back as a log."""
    from sample import ACCOUNTS, CARDS, SAVINGS
    from statewright.operators.state import current_state, domain_from_log
    from statewright.sources.logs import read_json_log
    from statewright.spec import ACCOUNTS as ACC_SPEC, CARDS as CARD_SPEC, SAVINGS as SAV_SPEC

    for folder, events in (("accounts", ACCOUNTS), ("cards", CARDS), ("savings_accounts", SAVINGS)):
        d = tmp_path / folder
        d.mkdir()
        for rid, op, ts, data, patch in events:
            body = {"id": rid, "op": op, "ts": ts}
            body.update({"data": data} if data else {"set": patch})
            (d / f"{ts}.json").write_text(json.dumps(body, indent=2))
    states = {}
    for folder, spec in (("accounts", ACC_SPEC), ("cards", CARD_SPEC), ("savings_accounts", SAV_SPEC)):
        dom = domain_from_log(spec, read_json_log(spark, str(tmp_path / folder)))
        states.update({r.id: r.asDict() for r in current_state(dom).collect()})
    assert states["a1globalid"]["card_id"] == "c2" and states["a1globalid"]["address"] == "Jakarta"
    assert states["c1globalid"]["status"] == "CLOSED" and states["c2globalid"]["credit_used"] == 37000
    assert states["sa1globalid"]["balance"] == 33000.0 and states["sa1globalid"]["interest_rate_percent"] == 4.0
