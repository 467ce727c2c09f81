"""Named queries over a folder of log tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``account_log``, ``card_log``, ``savings_log``, ``change_files``,
``domain_specs`` as Parquet) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.functions.time import MS_PER_DAY, ts_second, utc_day, utc_month
from statewright.operators import arrivals as arr_ops
from statewright.operators.deltas import state_delta
from statewright.operators import events as ev_ops
from statewright.operators.fields import field_history
from statewright.operators import joins as j_ops
from statewright.operators import quality as q_ops
from statewright.operators.scan import Skew
from statewright.operators.state import current_state, domain_from_log, load_domain, versions
from statewright.operators.totals import daily_positions, value_moves
from statewright.session import work_folder
from statewright.functions.payload import value_text
from statewright.sources import landing
from statewright.sources.logs import read_log, read_table
from statewright.spec import ACCOUNTS, BANKING, CARDS, SAVINGS, specs_from_table


# -- flattening -------------------------------------------------------------------------


def flatten_account_events(spark: SparkSession, root: str) -> DataFrame:
    """Every account log row with one column per payload field."""
    return ev_ops.flatten(read_log(spark, root, ACCOUNTS))


def flatten_card_events(spark: SparkSession, root: str) -> DataFrame:
    """Every card log row with one column per payload field."""
    return ev_ops.flatten(read_log(spark, root, CARDS))


def flatten_savings_events(spark: SparkSession, root: str) -> DataFrame:
    """Every savings log row with one column per payload field."""
    return ev_ops.flatten(read_log(spark, root, SAVINGS))


# -- Type 1 -----------------------------------------------------------------------------


def _current(spark, root, spec):
    dom = load_domain(spark, root, spec)
    return current_state(dom).select("id", "last_ts", *dom.field_names)


def current_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every account."""
    return _current(spark, root, ACCOUNTS)


def current_cards(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every card, closed and never-activated ones included."""
    return _current(spark, root, CARDS)


def current_savings(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every savings account."""
    return _current(spark, root, SAVINGS)


# -- Type 2 -----------------------------------------------------------------------------


def _history(spark, root, spec):
    dom = load_domain(spark, root, spec)
    return versions(dom).select("id", "seq", "eff_from", "eff_to", "is_current", *dom.field_names)


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every account with its validity interval."""
    return _history(spark, root, ACCOUNTS)


def card_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every card with its validity interval."""
    return _history(spark, root, CARDS)


def savings_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every savings account with its validity interval."""
    return _history(spark, root, SAVINGS)


def card_history_millis(spark: SparkSession, root: str) -> DataFrame:
    """Card history with millisecond validity, so events within one second stay apart."""
    dom = load_domain(spark, root, CARDS)
    return versions(dom, millis=True).select("id", "seq", "eff_from", "eff_to", "is_current", *dom.field_names)


# -- transactions -----------------------------------------------------------------------


def _banking(spark: SparkSession, root: str):
    return (load_domain(spark, root, ACCOUNTS), load_domain(spark, root, CARDS), load_domain(spark, root, SAVINGS))


# -- ownership and business transactions ------------------------------------------------


# -- event tables and capture quality ---------------------------------------------------


def _domains(spark: SparkSession, root: str):
    return [load_domain(spark, root, s) for s in BANKING]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def discover_change_logs(spark: SparkSession, root: str) -> DataFrame:
    """The three logs as one event table in record and time order, payloads as sorted JSON."""
    parts = []
    for dom in _domains(spark, root):
        v = versions(dom, fields=[])
        data_json, set_json = ev_ops.payload_json(dom.raw)
        parts.append(
            v.select(
                F.lit(dom.name).alias("domain"), "id", "op", "ts", "seq", ts_second("ts").alias("dt"),
                F.col("event_no").cast("long").alias("event_no"), data_json, set_json,
            )
        )
    return _union(parts)


def event_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each event's place in its record: position, second, previous time and gap."""
    parts = []
    for dom in _domains(spark, root):
        v = versions(dom, fields=[])
        parts.append(
            v.select(
                F.lit(dom.name).alias("domain"), "seq", "id", "ts", F.col("event_no").cast("long").alias("event_no"),
                ts_second("ts").alias("dt"), "prev_ts", (F.col("ts") - F.col("prev_ts")).alias("gap_ms"),
            )
        )
    return _union(parts)


def clean_change_logs(spark: SparkSession, root: str) -> DataFrame:
    """One row per captured event with its first arrival and number of copies."""
    return _union(
        [
            dom.events.select(
                F.lit(dom.name).alias("domain"), "seq", "id", "op", "ts",
                F.col("ingested_at").alias("first_ingested_at"), F.col("copies").cast("long").alias("copies"),
            )
            for dom in _domains(spark, root)
        ]
    )


def domain_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct events, distinct records and input rows per record type and in total."""
    per = _union(
        [
            dom.events.groupBy(F.lit(dom.name).alias("domain")).agg(
                F.count(F.lit(1)).alias("events"),
                F.countDistinct("id").alias("records"),
                F.sum("copies").cast("long").alias("rows"),
            )
            for dom in _domains(spark, root)
        ]
    )
    total = per.groupBy(F.lit("total").alias("domain")).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("events", "records", "rows")]
    )
    return per.unionByName(total)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Replayed (identical) and redelivered (same seq, other row) copies per table."""
    parts = []
    for dom in _domains(spark, root):
        distinct_rows = dom.raw.groupBy(*dom.raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_seq = distinct_rows.groupBy("seq").agg(F.count(F.lit(1)).alias("_d"), F.sum("_n").alias("_r"))
        parts.append(
            per_seq.groupBy(F.lit(dom.name).alias("domain")).agg(
                F.sum("_r").cast("long").alias("rows"),
                F.sum("_d").cast("long").alias("distinct_rows"),
                F.count(F.lit(1)).alias("events"),
            )
        )
    return _union(parts).select(
        "domain", "rows", "distinct_rows", "events",
        (F.col("rows") - F.col("distinct_rows")).alias("replays"),
        (F.col("distinct_rows") - F.col("events")).alias("redeliveries"),
    )


def event_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every capture rule each event breaks, for quarantine."""
    return _union([q_ops.broken_rules(q_ops.rule_flags(dom)) for dom in _domains(spark, root)])


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Events that arrived after later events of their record, and how often they were overtaken."""
    parts = []
    for dom in _domains(spark, root):
        # Only records with a late event need their events ranked.
        late = arr_ops.mark_overtaken(dom.events, dom.hot()).where("overtaken").select("id").distinct()
        events = dom.events.join(late, "id", "left_semi")
        parts.append(arr_ops.overtaken(arr_ops.arrival_ranks(events, dom.name, dom.skew), dom.skew))
    return _union(parts)


def late_arrival_report_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per table and UTC day: events, events overtaken by later ones, and the median delay of those."""
    return _union(
        [arr_ops.daily_delays(arr_ops.mark_overtaken(dom.events, dom.hot()), dom.name) for dom in _domains(spark, root)]
    )


def zero_length_versions(spark: SparkSession, root: str) -> DataFrame:
    """History versions that start and end in the same second."""
    parts = []
    for dom in _domains(spark, root):
        v = versions(dom, fields=[])
        parts.append(
            v.where(F.col("eff_from") == F.col("eff_to")).select(
                F.lit(dom.name).alias("domain"), "id", "seq", "eff_from", "next_seq"
            )
        )
    return _union(parts)


def daily_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per table and UTC day: events, distinct records, creates and late arrivals."""
    return _union(
        [
            dom.events.groupBy(F.lit(dom.name).alias("domain"), utc_day("ts").alias("day")).agg(
                F.count(F.lit(1)).alias("events"),
                F.countDistinct("id").alias("records"),
                F.count(F.when(F.col("data").isNotNull(), 1)).alias("creates"),
                F.count(F.when(q_ops.is_late(), 1)).alias("late"),
            )
            for dom in _domains(spark, root)
        ]
    )


def record_lifecycles(spark: SparkSession, root: str) -> DataFrame:
    """Per record: creation, first and last event, event count, closing and current status."""
    parts = []
    for dom in _domains(spark, root):
        has_status = "status" in dom.field_names
        v = versions(dom, fields=["status"] if has_status else [])
        status = F.col("status") if has_status else F.lit(None).cast("string")
        parts.append(
            v.groupBy(F.lit(dom.name).alias("domain"), "id").agg(
                F.min(F.when(F.col("data").isNotNull(), F.col("ts"))).alias("created_ts"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count(F.lit(1)).alias("events"),
                F.min(F.when(status == "CLOSED", F.col("ts"))).alias("closed_ts"),
                F.max_by(status, F.struct("ts", "seq")).alias("current_status"),
            )
        )
    return _union(parts)


def dormant_records(spark: SparkSession, root: str, end_ms: int | None = None, days: int = 90) -> DataFrame:
    """Records without any event in the ``days`` before ``end_ms`` (default: the year's end), with their state then."""
    end = YEAR_END_MS if end_ms is None else end_ms
    day_ms = 86_400_000
    return _union(
        [
            current_state(dom, dom.events.where(F.col("ts") < end)).where(F.col("last_ts") < end - days * day_ms).select(
                F.lit(dom.name).alias("domain"), "id", "last_ts",
                F.floor((F.lit(end) - F.col("last_ts")) / day_ms).cast("long").alias("idle_days"), dom.state_json().alias("state_json"),
            )
            for dom in _domains(spark, root)
        ]
    )


def closed_card_activity(spark: SparkSession, root: str) -> DataFrame:
    """Card events after the event that first closed the card."""
    dom = load_domain(spark, root, CARDS)
    v = versions(dom, fields=["status", "credit_used"])
    closing = (
        v.where(F.col("status") == "CLOSED")
        .groupBy("id")
        .agg(F.min(F.struct("event_no", "ts")).alias("_c"))
        .select("id", F.col("_c.event_no").alias("_closed_no"), F.col("_c.ts").alias("closed_ts"))
    )
    return (
        v.join(closing, "id")
        .where(F.col("event_no") > F.col("_closed_no"))
        .select("id", "seq", "ts", "closed_ts", F.col("status").alias("status_after"), F.col("credit_used").alias("credit_used_after"))
    )


def credit_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Card versions whose credit used exceeds the monthly limit."""
    dom = load_domain(spark, root, CARDS)
    v = versions(dom, fields=["credit_used", "monthly_limit"])
    return v.where(F.col("credit_used") > F.col("monthly_limit")).select(
        "id", "seq", "ts", "credit_used", "monthly_limit", (F.col("credit_used") - F.col("monthly_limit")).alias("excess")
    )


def contact_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per account: how often phone, email, address and name changed."""
    dom = load_domain(spark, root, ACCOUNTS)
    names = {"phone_number": "phone_changes", "email": "email_changes", "address": "address_changes", "name": "name_changes"}
    present = [f for f in dom.fields if f.name in names]
    v = versions(dom, before=True, fields=list(names))
    changed = {
        f.name: f.set_col.isNotNull() & ~f.set_col.eqNullSafe(F.col(f.name + "__before")) for f in present if f.in_set
    }
    return v.groupBy("id").agg(
        *[
            (F.count(F.when(changed[n], 1)) if n in changed else F.lit(0).cast("long")).alias(out)
            for n, out in names.items()
        ]
    )


def shared_contact_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Current accounts sharing one email once case and surrounding white space are ignored."""
    dom = load_domain(spark, root, ACCOUNTS)
    cur = current_state(dom)
    key = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    return (
        cur.select("id", key.alias("email_key"))
        .where(F.col("email_key").isNotNull() & (F.col("email_key") != ""))
        .groupBy("email_key")
        .agg(F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("accounts") >= 2)
    )


# -- joins ------------------------------------------------------------------------------


def _current_sides(spark: SparkSession, root: str):
    acc, cards, sav = _banking(spark, root)
    a = j_ops.prefixed(current_state(acc), "acc_", "acc_id", ["last_ts", *acc.field_names])
    c = j_ops.prefixed(current_state(cards), "card_", "card_rec_id", ["last_ts", *cards.field_names])
    s = j_ops.prefixed(current_state(sav), "sav_", "sav_id", ["last_ts", *sav.field_names])
    return a, c, s


def current_state_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each current account with the current card and savings account it links now."""
    a, c, s = _current_sides(spark, root)
    ac = j_ops.link_join(a, c, "acc_card_id", "card_card_id")
    return j_ops.link_join(ac, s, "acc_savings_account_id", "sav_savings_account_id")


def current_accounts_with_cards(spark: SparkSession, root: str) -> DataFrame:
    """Each current account with the current card whose card_id it holds."""
    a, c, _ = _current_sides(spark, root)
    return j_ops.link_join(a.drop("acc_last_ts"), c.drop("card_last_ts"), "acc_card_id", "card_card_id")


def _pair_versions(spark: SparkSession, root: str, child_spec, key: str):
    acc = load_domain(spark, root, ACCOUNTS)
    child = load_domain(spark, root, child_spec)
    return versions(acc, fields=[key]), versions(child, fields=[key])


def same_start_card_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Account and card versions linking one card_id that start in the same second."""
    p, c = _pair_versions(spark, root, CARDS, "card_id")
    return j_ops.same_start_pairs(p, c, "card_id").select(
        F.col("p_id").alias("acc_id"), F.col("p_seq").alias("acc_seq"), F.col("c_id").alias("card_rec_id"),
        F.col("c_seq").alias("card_seq"), "card_id", "eff_from", F.col("p_eff_to").alias("acc_eff_to"),
        F.col("c_eff_to").alias("card_eff_to"),
    )


def same_start_savings_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Account and savings versions linking one savings_account_id that start in the same second."""
    p, c = _pair_versions(spark, root, SAVINGS, "savings_account_id")
    return j_ops.same_start_pairs(p, c, "savings_account_id").select(
        F.col("p_id").alias("acc_id"), F.col("p_seq").alias("acc_seq"), F.col("c_id").alias("sav_rec_id"),
        F.col("c_seq").alias("sav_seq"), "savings_account_id", "eff_from", F.col("p_eff_to").alias("acc_eff_to"),
        F.col("c_eff_to").alias("sav_eff_to"),
    )


def overlapping_card_versions(spark: SparkSession, root: str) -> DataFrame:
    """Account and card versions linking one card_id whose validity overlaps, with the overlap."""
    p, c = _pair_versions(spark, root, CARDS, "card_id")
    return j_ops.overlap_pairs(p, c, "card_id", Skew.from_session(spark)).select(
        F.col("p_id").alias("acc_id"), F.col("p_seq").alias("acc_seq"), F.col("c_id").alias("card_rec_id"),
        F.col("c_seq").alias("card_seq"), "card_id", "valid_from", "valid_to",
    )


def overlapping_savings_versions(spark: SparkSession, root: str) -> DataFrame:
    """Account and savings versions linking one savings_account_id whose validity overlaps."""
    p, c = _pair_versions(spark, root, SAVINGS, "savings_account_id")
    return j_ops.overlap_pairs(p, c, "savings_account_id", Skew.from_session(spark)).select(
        F.col("p_id").alias("acc_id"), F.col("p_seq").alias("acc_seq"), F.col("c_id").alias("sav_rec_id"),
        F.col("c_seq").alias("sav_seq"), "savings_account_id", "valid_from", "valid_to",
    )


# -- timelines and point-in-time views --------------------------------------------------

# Default instant of the point-in-time views: 2025-07-01 00:00:00 UTC in epoch milliseconds.
DEFAULT_AS_OF_MS = 1751328000000


def accounts_as_of(spark: SparkSession, root: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Every account's state after its last event at or before the instant."""
    dom = load_domain(spark, root, ACCOUNTS)
    cur = current_state(dom, dom.events.where(F.col("ts") <= as_of_ms))
    return cur.select("id", F.col("last_ts").alias("as_of_ts"), *dom.field_names)


def bank_snapshot_as_of(spark: SparkSession, root: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Each account as of the instant with the card and savings account it linked then."""
    acc, cards, sav = _banking(spark, root)
    at = F.col("ts") <= as_of_ms
    a = j_ops.prefixed(current_state(acc, acc.events.where(at)), "acc_", "acc_id", acc.field_names)

    def child(dom, prefix, id_name, key):
        cur = current_state(dom, dom.events.where(at)).where(j_ops.linkable(F.col(key)))
        best = cur.groupBy(key).agg(F.max_by(F.struct("id", *dom.field_names), F.struct("last_ts", "id")).alias("_b"))
        return best.select(
            F.col("_b.id").alias(id_name), *[F.col("_b").getField(n).alias(prefix + n) for n in dom.field_names]
        )

    c = child(cards, "card_", "card_rec_id", "card_id")
    s = child(sav, "sav_", "sav_id", "savings_account_id")
    ac = j_ops.link_join(a, c, "acc_card_id", "card_card_id", "left")
    return j_ops.link_join(ac, s, "acc_savings_account_id", "sav_savings_account_id", "left")


# -- periods and runs -------------------------------------------------------------------

# End of the reporting year, 2026-01-01 00:00:00 UTC, in epoch milliseconds.
YEAR_END_MS = 1767225600000
# Month ends of the reporting year: the first instants of 2025-02 .. 2026-01 (UTC), epoch milliseconds.
MONTH_ENDS_MS = [
    1738368000000, 1740787200000, 1743465600000, 1746057600000, 1748736000000, 1751328000000,
    1754006400000, 1756684800000, 1759276800000, 1761955200000, 1764547200000, 1767225600000,
]


# -- knowledge over time ----------------------------------------------------------------

# Default loads compared by the state export: 2025-10-01 and 2025-11-01 00:00:00 UTC, epoch milliseconds.
DEFAULT_LOADS_MS = (1759276800000, 1761955200000)


def current_state_delta(spark: SparkSession, root: str, loads_ms: tuple[int, int] = DEFAULT_LOADS_MS) -> DataFrame:
    """Records whose current state differs between two loads, with the old and the new state."""
    since, until = (F.timestamp_millis(F.lit(ms)) for ms in loads_ms)
    return _union([state_delta(dom, since, until).select(F.lit(dom.name).alias("domain"), "*") for dom in _domains(spark, root)])


# -- open-schema (map) views ------------------------------------------------------------


def _configured(spark: SparkSession, root: str):
    """Domains as configured by the ``domain_specs`` table."""
    specs = specs_from_table(read_table(spark, root, "domain_specs"))
    return [load_domain(spark, root, s) for s in specs]


def _links_map(dom) -> F.Column:
    keys = [k for k in dom.spec.link_keys if k in dom.field_names]
    if not keys:
        return F.create_map().cast("map<string,string>")
    m = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.col(k).cast("string") for k in keys]))
    return F.map_filter(m, lambda k, v: v.isNotNull())


def generic_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every configured record type as a field-to-text map, with its links."""
    return _union(
        [
            current_state(dom).select(
                F.lit(dom.name).alias("domain"), "id", "last_ts", dom.state_map().alias("state"),
                _links_map(dom).alias("links"),
            )
            for dom in _configured(spark, root)
        ]
    )


def generic_history(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of every configured record type, each state as a field-to-text map."""
    return _union(
        [
            versions(dom).select(
                F.lit(dom.name).alias("domain"), "id", "seq", "eff_from", "eff_to", "is_current",
                dom.state_map().alias("state"),
            )
            for dom in _configured(spark, root)
        ]
    )


def payload_field_values(spark: SparkSession, root: str) -> DataFrame:
    """Every non-null payload field of every event as a (section, field, value) row."""
    parts = []
    for dom in _domains(spark, root):
        entries = []
        for section in ("data", "set"):
            for f in dom.fields:
                if (section == "data" and f.in_data) or (section == "set" and f.in_set):
                    raw = F.col(section).getField(f.name)
                    entries.append(
                        F.struct(
                            F.lit(section).alias("section"),
                            F.lit(f.name).alias("field"),
                            value_text(raw, dom.raw.schema[section].dataType[f.name].dataType).alias("value"),
                        )
                    )
        arr = F.filter(F.array(*entries), lambda e: e["value"].isNotNull())
        parts.append(
            dom.events.select(F.lit(dom.name).alias("domain"), "seq", "id", F.inline(arr))
        )
    return _union(parts)


def field_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every field a patch changed: record, time, field, old and new value as text."""
    parts = []
    for dom in _domains(spark, root):
        settable = [f for f in dom.fields if f.in_set]
        v = versions(dom, before=True, fields=[f.name for f in settable])
        entries = [
            F.when(
                f.set_col.isNotNull() & ~f.set_col.eqNullSafe(F.col(f.name + "__before")),
                F.struct(
                    F.lit(f.name).alias("field"),
                    value_text(F.col(f.name + "__before"), f.dtype).alias("old_value"),
                    value_text(f.set_col, f.dtype).alias("new_value"),
                ),
            )
            for f in settable
        ]
        arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
        parts.append(v.select(F.lit(dom.name).alias("domain"), "seq", "id", "ts", F.inline(arr)))
    return _union(parts)


def history_tables(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of the three record types with link keys and the state as JSON."""
    parts = []
    for dom in _domains(spark, root):
        parts.append(
            versions(dom).select(
                F.lit(dom.name).alias("domain"), "id", "seq", "eff_from", "eff_to", "is_current",
                *dom.link_cols(), dom.state_json().alias("state_json"),
            )
        )
    return _union(parts)


# -- links between record types ---------------------------------------------------------

_CHILD_KEYS = (("card", CARDS, "card_id"), ("savings", SAVINGS, "savings_account_id"))


# -- estimates --------------------------------------------------------------------------


def approx_daily_active_records(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct records changed per table and UTC day.

    Each task builds one HyperLogLog sketch per day (2^14 buckets, about 0.8%
    standard error) and only sketches are shuffled.  The sketch keeps exact
    hash lists while a day has few records, so small counts are exact too.
    """
    return _union(
        [
            read_log(spark, root, s).groupBy(F.lit(s.domain).alias("domain"), utc_day("ts").alias("day")).agg(
                F.hll_sketch_estimate(F.hll_sketch_agg("id", 14)).cast("double").alias("records_estimate")
            )
            for s in BANKING
        ]
    )


def frequent_records(spark: SparkSession, root: str) -> DataFrame:
    """Records carrying at least about 1% of their table's events, with their estimated share.

    Shares are counted on raw rows, copies included: copies are rare, so the
    estimate stays well within its tolerance and no de-duplicating shuffle is
    needed.  Records are reported from a share of 0.75%, midway between the
    must-report and must-not-report bounds.
    """
    parts = []
    for s in BANKING:
        log = read_log(spark, root, s).select(F.lit(s.domain).alias("domain"), "id")
        per = log.groupBy("domain", "id").agg(F.count(F.lit(1)).alias("_n"))
        # One row per domain: broadcasting it is bounded by the number of record types.
        total = F.broadcast(log.groupBy("domain").agg(F.count(F.lit(1)).alias("_t")))
        parts.append(
            per.join(total, "domain")
            .select("domain", "id", (F.col("_n") / F.col("_t")).alias("share_estimate"))
            .where(F.col("share_estimate") >= 0.0075)
        )
    return _union(parts)


# -- landed JSON files ------------------------------------------------------------------


def _parsed_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.parse_files(read_table(spark, root, "change_files"))


def parse_change_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file parsed into the change-event envelope, with its validity."""
    return _parsed_files(spark, root).select(
        "path", "domain", "landed_at", "valid", "id", "op", "ts", "is_create", "payload_json"
    )


def malformed_change_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that are not valid change events, with the first reason each fails."""
    return _parsed_files(spark, root).where(~F.col("valid")).select("path", "domain", "reason")


def payload_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types valid landed files use, per record type and payload section."""
    return (
        landing.payload_fields(_parsed_files(spark, root))
        .groupBy("domain", "section", "field", "json_type")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid change events from landed files, with their earliest landing."""
    return landing.distinct_events(_parsed_files(spark, root)).select(
        "domain", "id", "op", "ts", "is_create", "payload_json", "path", "landed_at"
    )


def landing_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the records that arrive as landed files, from their valid events."""
    return landing.current_state(landing.distinct_events(_parsed_files(spark, root)))


def open_field_history(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each field of the landed records had which value, unforeseen and nested fields included."""
    return field_history(landing.distinct_events(_parsed_files(spark, root)), Skew.from_session(spark))


# -- incremental maintenance ------------------------------------------------------------

# Default cut between the stored tables and the merged batch: 2025-10-01 00:00:00 UTC.
DEFAULT_CUTOFF_MS = 1759276800000


def _split_by_arrival(log: DataFrame, cutoff_ms: int):
    before = F.col("ingested_at") < F.timestamp_millis(F.lit(cutoff_ms))
    return log.where(before), log.where(~before)
