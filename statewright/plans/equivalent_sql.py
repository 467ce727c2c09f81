"""Plain-SQL statements of what the queries return, for checking them.

Each constant is a DuckDB query over the log tables registered as views under
their own names.  They restate the rules with straightforward window
functions on one machine; the Spark queries must return the same rows.
``EQUIVALENT_SQL`` maps query names to these statements.
"""

from __future__ import annotations

# State fields of each record type: (field, where it can come from, SQL type).
# 'd' = data of the first event, 's' = set patches.
_FIELDS = {
    "accounts": (
        "account_log",
        [
            ("account_id", "d", None),
            ("name", "ds", None),
            ("address", "ds", None),
            ("phone_number", "ds", None),
            ("email", "ds", None),
            ("card_id", "s", None),
            ("savings_account_id", "s", None),
        ],
    ),
    "cards": (
        "card_log",
        [
            ("card_id", "d", None),
            ("card_number", "d", None),
            ("credit_used", "ds", None),
            ("monthly_limit", "ds", None),
            ("status", "ds", None),
        ],
    ),
    "savings_accounts": (
        "savings_log",
        [
            ("savings_account_id", "d", None),
            ("balance", "ds", "DOUBLE"),
            ("interest_rate_percent", "ds", None),
            ("status", "ds", None),
        ],
    ),
}


def _distinct(table: str, name: str = "ev") -> str:
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY ingested_at) AS rn FROM {table}
  ) WHERE rn = 1
)"""


def _state_expr(f: str, how: str, cast: str | None, w: str = "w") -> str:
    parts = []
    if "s" in how:
        parts.append(f'last_value("set".{f} IGNORE NULLS) OVER {w}')
    if "d" in how:
        parts.append(f"first_value(data.{f}) OVER {w}")
    e = parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"
    return f"CAST({e} AS {cast})" if cast else e


def _states(domain: str, name: str = "st", src: str = "ev", extra: str = "") -> str:
    """CTE with the state after every distinct event, plus order columns."""
    _, fields = _FIELDS[domain]
    st = ",\n    ".join(f"{_state_expr(f, h, c)} AS {f}" for f, h, c in fields)
    return f"""{name} AS (
  SELECT id, seq, ts, op, data, "set", ingested_at,
    row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS event_no,
    lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS prev_ts,
    lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS next_ts,
    lead(seq) OVER (PARTITION BY id ORDER BY ts, seq) AS next_seq,
    {st}{extra}
  FROM {src}
  WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


def _names(domain: str) -> list[str]:
    return [f for f, _, _ in _FIELDS[domain][1]]


def _history(domain: str) -> str:
    table, _ = _FIELDS[domain]
    return f"""WITH {_distinct(table)},
{_states(domain)}
SELECT id, seq,
  to_timestamp(floor(ts / 1000)) AS eff_from,
  coalesce(to_timestamp(floor(next_ts / 1000)), TIMESTAMPTZ '2999-12-31 00:00:00+00') AS eff_to,
  CASE WHEN next_ts IS NULL THEN 1 ELSE 0 END AS is_current,
  {", ".join(_names(domain))}
FROM st
"""


def _current(domain: str) -> str:
    table, _ = _FIELDS[domain]
    return f"""WITH {_distinct(table)},
{_states(domain)}
SELECT id, ts AS last_ts, {", ".join(_names(domain))}
FROM st WHERE next_ts IS NULL
"""


ACCOUNT_HISTORY_SQL = _history("accounts")
CARD_HISTORY_SQL = _history("cards")
SAVINGS_HISTORY_SQL = _history("savings_accounts")
CURRENT_ACCOUNTS_SQL = _current("accounts")
CURRENT_CARDS_SQL = _current("cards")
CURRENT_SAVINGS_SQL = _current("savings_accounts")

CARD_HISTORY_MILLIS_SQL = f"""WITH {_distinct("card_log")},
{_states("cards")}
SELECT id, seq,
  make_timestamp(ts * 1000) AS eff_from,
  coalesce(make_timestamp(next_ts * 1000), TIMESTAMP '2999-12-31 00:00:00') AS eff_to,
  CASE WHEN next_ts IS NULL THEN 1 ELSE 0 END AS is_current,
  {", ".join(_names("cards"))}
FROM st
"""

# Transactions: value changes of credit_used (cards) and balance (savings).
_TX = f"""{_distinct("card_log", "cev")},
{_distinct("savings_log", "sev")},
{_states("cards", "cst", "cev")},
{_states("savings_accounts", "sst", "sev")},
cv AS (
  SELECT 'cards' AS domain, id, seq, ts, 'credit_used' AS field,
    CAST(lag(credit_used) OVER (PARTITION BY id ORDER BY ts, seq) AS DOUBLE) AS before,
    CAST(credit_used AS DOUBLE) AS after, data
  FROM cst
),
sv AS (
  SELECT 'savings_accounts' AS domain, id, seq, ts, 'balance' AS field,
    CAST(lag(balance) OVER (PARTITION BY id ORDER BY ts, seq) AS DOUBLE) AS before,
    CAST(balance AS DOUBLE) AS after, data
  FROM sst
),
tx AS (
  SELECT domain, id, seq, ts, field, before, after, after - before AS amount
  FROM (SELECT * FROM cv UNION ALL SELECT * FROM sv)
  WHERE before IS NOT NULL AND after IS NOT NULL AND before <> after AND data IS NULL
)"""

VALUE_TRANSACTIONS_SQL = f"""WITH {_TX}
SELECT * FROM tx
"""

TRANSACTION_REPORT_SQL = f"""WITH {_TX}
SELECT domain, id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, sum(amount) AS net,
  coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS gross_in,
  coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS gross_out
FROM tx GROUP BY domain, id
"""

MONTHLY_TRANSACTION_TOTALS_SQL = f"""WITH {_TX}
SELECT domain, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, count(*) AS n,
  coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS inflow,
  coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS outflow,
  sum(amount) AS net,
  count(DISTINCT id) AS instruments
FROM tx GROUP BY ALL
"""

LARGEST_TRANSACTIONS_SQL = f"""WITH {_TX},
r AS (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY abs(amount) DESC, seq) AS rank FROM tx)
SELECT domain, CAST(rank AS INTEGER) AS rank, id, seq, ts, amount FROM r WHERE rank <= 100
"""

# Ownership: link runs of accounts, then the owning account of each child event.
_OWN = f"""{_distinct("account_log", "aev")},
{_states("accounts", "ast", "aev")},
{_distinct("card_log", "cev")},
{_states("cards", "cst", "cev")},
{_distinct("savings_log", "sev")},
{_states("savings_accounts", "sst", "sev")},
ach AS (
  SELECT *,
    lag(card_id) OVER (PARTITION BY id ORDER BY ts, seq) AS prev_card,
    lag(savings_account_id) OVER (PARTITION BY id ORDER BY ts, seq) AS prev_sav
  FROM ast
),
card_runs AS (
  SELECT * FROM (
    SELECT id AS acc_id, card_id AS value, ts AS start_ts,
      lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS end_ts
    FROM ach WHERE card_id IS DISTINCT FROM prev_card
  ) WHERE value IS NOT NULL AND value <> ''
),
sav_runs AS (
  SELECT * FROM (
    SELECT id AS acc_id, savings_account_id AS value, ts AS start_ts,
      lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS end_ts
    FROM ach WHERE savings_account_id IS DISTINCT FROM prev_sav
  ) WHERE value IS NOT NULL AND value <> ''
),
cown AS (
  SELECT c.seq, any_value(c.id) AS id, any_value(c.ts) AS ts, any_value(c.data) IS NOT NULL AS data_present,
    arg_max(r.acc_id, (r.start_ts, r.acc_id)) AS owner_id
  FROM cst c LEFT JOIN card_runs r
    ON r.value = c.card_id AND r.start_ts <= c.ts AND (r.end_ts IS NULL OR c.ts < r.end_ts)
  GROUP BY c.seq
),
sown AS (
  SELECT s.seq, any_value(s.id) AS id, any_value(s.ts) AS ts, any_value(s.data) IS NOT NULL AS data_present,
    arg_max(r.acc_id, (r.start_ts, r.acc_id)) AS owner_id
  FROM sst s LEFT JOIN sav_runs r
    ON r.value = s.savings_account_id AND r.start_ts <= s.ts AND (r.end_ts IS NULL OR s.ts < r.end_ts)
  GROUP BY s.seq
),
owned AS (
  SELECT 'accounts' AS domain, seq, id, ts, id AS owner_id, data IS NOT NULL AS data_present,
    coalesce("set".card_id = '', false) AS card_closing FROM aev
  UNION ALL SELECT 'cards', seq, id, ts, owner_id, data_present, false FROM cown
  UNION ALL SELECT 'savings_accounts', seq, id, ts, owner_id, data_present, false FROM sown
)"""

UNIFIED_EVENT_LOG_SQL = f"""WITH {_OWN}
SELECT domain, seq, id, ts, owner_id FROM owned
"""

_GROUPS = f"""{_OWN},
g AS (
  SELECT coalesce(owner_id, id) AS owner_id, ts, count(*) AS events,
    list_sort(list_distinct(list(domain))) AS domains,
    bool_or(domain = 'cards' AND data_present) AS card_open,
    bool_or(domain = 'savings_accounts' AND data_present) AS sav_open,
    bool_or(card_closing) AS card_close
  FROM owned GROUP BY 1, 2
)"""

SIMULTANEOUS_EVENT_GROUPS_SQL = f"""WITH {_GROUPS}
SELECT owner_id, ts, events, domains FROM g
"""

TRANSACTION_KINDS_SQL = f"""WITH {_GROUPS},
k AS (
  SELECT CASE WHEN card_open THEN 'card_opening' WHEN sav_open THEN 'savings_opening'
    WHEN card_close THEN 'card_closing' WHEN len(domains) > 1 THEN 'multi_table'
    ELSE 'independent' END AS kind, events
  FROM g
)
SELECT kind, count(*) AS groups, sum(events) AS events FROM k GROUP BY kind
"""

TOLERANCE_EVENT_GROUPS_SQL = f"""WITH {_OWN},
o AS (SELECT coalesce(owner_id, id) AS owner_id, ts, domain FROM owned),
p AS (SELECT *, lag(ts) OVER (PARTITION BY owner_id ORDER BY ts) AS prev_ts FROM o),
q AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 60000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY owner_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM p
)
SELECT owner_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
  list_sort(list_distinct(list(domain))) AS domains
FROM q GROUP BY owner_id, grp
"""

EQUIVALENT_SQL = {
    "account_history": ACCOUNT_HISTORY_SQL,
    "card_history": CARD_HISTORY_SQL,
    "savings_history": SAVINGS_HISTORY_SQL,
    "card_history_millis": CARD_HISTORY_MILLIS_SQL,
    "current_accounts": CURRENT_ACCOUNTS_SQL,
    "current_cards": CURRENT_CARDS_SQL,
    "current_savings": CURRENT_SAVINGS_SQL,
    "transaction_report": TRANSACTION_REPORT_SQL,
}


_DOMAIN_TABLES = (("accounts", "account_log"), ("cards", "card_log"), ("savings_accounts", "savings_log"))


def _per_domain(select: str, extra_ctes: str = "") -> str:
    """Union of one SELECT per record type over its distinct events in record order.

    ``select`` may use ``{d}`` for the domain name and reads CTE ``st{i}``.
    """
    ctes = []
    sels = []
    for i, (d, t) in enumerate(_DOMAIN_TABLES):
        ctes.append(_distinct(t, f"ev{i}"))
        ctes.append(_states(d, f"st{i}", f"ev{i}"))
        sels.append(select.format(d=d, i=i))
    return "WITH " + ",\n".join(ctes) + extra_ctes + "\n" + "\nUNION ALL\n".join(sels)


def _json_no_nulls(expr: str) -> str:
    """A struct as JSON text without its null fields (null when the struct is null)."""
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE CAST(to_json(map_from_entries(list_filter("
        f"map_entries(CAST(to_json({expr}) AS MAP(VARCHAR, JSON))), lambda x: x.value::VARCHAR <> 'null'))) "
        "AS VARCHAR) END"
    )


DISCOVER_CHANGE_LOGS_SQL = _per_domain(
    """SELECT '{d}' AS domain, id, op, ts, seq, to_timestamp(floor(ts / 1000)) AS dt, event_no,
  """
    + _json_no_nulls("data").replace("{", "{{").replace("}", "}}")
    + """ AS data_json,
  """
    + _json_no_nulls('"set"').replace("{", "{{").replace("}", "}}")
    + """ AS set_json
FROM st{i}"""
)

EVENT_POSITIONS_SQL = _per_domain(
    """SELECT '{d}' AS domain, seq, id, ts, event_no, to_timestamp(floor(ts / 1000)) AS dt, prev_ts,
  ts - prev_ts AS gap_ms
FROM st{i}"""
)

CLEAN_CHANGE_LOGS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS domain, seq, arg_min_null(id, ingested_at) AS id, arg_min_null(op, ingested_at) AS op,
  arg_min_null(ts, ingested_at) AS ts, min(ingested_at) AS first_ingested_at, count(*) AS copies
FROM {t} GROUP BY seq"""
    for d, t in _DOMAIN_TABLES
)

DOMAIN_RECORD_COUNTS_SQL = (
    "WITH c AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{d}' AS domain, count(DISTINCT seq) AS events, count(DISTINCT id) AS records, count(*) AS rows FROM {t}"
        for d, t in _DOMAIN_TABLES
    )
    + "\n)\nSELECT * FROM c UNION ALL SELECT 'total', sum(events), sum(records), sum(rows) FROM c\n"
)

DUPLICATE_DELIVERIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS domain, rows, distinct_rows, events, rows - distinct_rows AS replays,
  distinct_rows - events AS redeliveries
FROM (SELECT (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(DISTINCT seq) FROM {t}) AS events)"""
    for d, t in _DOMAIN_TABLES
)

EVENT_QUALITY_REPORT_SQL = _per_domain(
    """SELECT '{d}' AS domain, seq, id, ts, rule FROM (
  SELECT seq, id, ts, unnest([
    CASE WHEN op IS NULL OR op NOT IN ('c', 'u') THEN 'unknown_op' END,
    CASE WHEN data IS NULL AND "set" IS NULL THEN 'no_payload' END,
    CASE WHEN data IS NOT NULL AND "set" IS NOT NULL THEN 'both_payloads' END,
    CASE WHEN event_no = 1 AND data IS NULL THEN 'update_before_create' END,
    CASE WHEN event_no > 1 AND data IS NOT NULL THEN 'repeated_create' END,
    CASE WHEN prev_ts = ts OR lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) = ts THEN 'same_ms' END,
    CASE WHEN epoch_us(ingested_at) > (ts + 3600000) * 1000 THEN 'late' END
  ]) AS rule FROM st{i}
) WHERE rule IS NOT NULL"""
)

ZERO_LENGTH_VERSIONS_SQL = _per_domain(
    """SELECT '{d}' AS domain, id, seq, to_timestamp(floor(ts / 1000)) AS eff_from, next_seq
FROM st{i} WHERE next_ts IS NOT NULL AND floor(ts / 1000) = floor(next_ts / 1000)"""
)

DAILY_ACTIVITY_COUNTS_SQL = _per_domain(
    """SELECT '{d}' AS domain, CAST(make_timestamp((ts // 86400000) * 86400000000) AS DATE) AS day,
  count(*) AS events, count(DISTINCT id) AS records, count(*) FILTER (WHERE data IS NOT NULL) AS creates,
  count(*) FILTER (WHERE epoch_us(ingested_at) > (ts + 3600000) * 1000) AS late
FROM st{i} GROUP BY ALL"""
)

MOST_ACTIVE_RECORDS_SQL = (
    "WITH p AS (\n"
    + _per_domain(
        "SELECT '{d}' AS domain, id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts FROM st{i} GROUP BY id"
    ).replace("WITH ", "", 1)
)
MOST_ACTIVE_RECORDS_SQL = (
    "WITH "
    + ",\n".join(
        [_distinct(t, f"ev{i}") for i, (d, t) in enumerate(_DOMAIN_TABLES)]
    )
    + ",\np AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{d}' AS domain, id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts FROM ev{i} GROUP BY id"
        for i, (d, t) in enumerate(_DOMAIN_TABLES)
    )
    + """
),
r AS (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY events DESC, id) AS rank FROM p)
SELECT domain, CAST(rank AS INTEGER) AS rank, id, events, first_ts, last_ts FROM r WHERE rank <= 20
"""
)

RECORD_LIFECYCLES_SQL = _per_domain(
    """SELECT '{d}' AS domain, id, min(ts) FILTER (WHERE data IS NOT NULL) AS created_ts, min(ts) AS first_ts,
  max(ts) AS last_ts, count(*) AS events,
  {closed} AS closed_ts, {status} AS current_status
FROM st{i} GROUP BY id"""
    .replace("{closed}", "{{closed{i}}}")
    .replace("{status}", "{{status{i}}}")
).format(
    closed0="CAST(NULL AS BIGINT)",
    status0="CAST(NULL AS VARCHAR)",
    closed1="min(ts) FILTER (WHERE status = 'CLOSED')",
    status1="arg_max(status, (ts, seq))",
    closed2="min(ts) FILTER (WHERE status = 'CLOSED')",
    status2="arg_max(status, (ts, seq))",
)

CLOSED_CARD_ACTIVITY_SQL = f"""WITH {_distinct("card_log")},
{_states("cards")},
c AS (SELECT id, arg_min(event_no, event_no) AS closed_no, arg_min(ts, event_no) AS closed_ts
      FROM st WHERE status = 'CLOSED' GROUP BY id)
SELECT st.id, seq, ts, closed_ts, status AS status_after, credit_used AS credit_used_after
FROM st JOIN c ON st.id = c.id WHERE event_no > closed_no
"""

CREDIT_LIMIT_BREACHES_SQL = f"""WITH {_distinct("card_log")},
{_states("cards")}
SELECT id, seq, ts, credit_used, monthly_limit, credit_used - monthly_limit AS excess
FROM st WHERE credit_used > monthly_limit
"""

CONTACT_CHANGE_COUNTS_SQL = f"""WITH {_distinct("account_log")},
{_states("accounts")},
b AS (
  SELECT *,
    lag(phone_number) OVER (PARTITION BY id ORDER BY ts, seq) AS b_phone,
    lag(email) OVER (PARTITION BY id ORDER BY ts, seq) AS b_email,
    lag(address) OVER (PARTITION BY id ORDER BY ts, seq) AS b_address,
    lag(name) OVER (PARTITION BY id ORDER BY ts, seq) AS b_name
  FROM st
)
SELECT id,
  count(*) FILTER (WHERE "set".phone_number IS NOT NULL AND "set".phone_number IS DISTINCT FROM b_phone) AS phone_changes,
  count(*) FILTER (WHERE "set".email IS NOT NULL AND "set".email IS DISTINCT FROM b_email) AS email_changes,
  count(*) FILTER (WHERE "set".address IS NOT NULL AND "set".address IS DISTINCT FROM b_address) AS address_changes,
  count(*) FILTER (WHERE "set".name IS NOT NULL AND "set".name IS DISTINCT FROM b_name) AS name_changes
FROM b GROUP BY id
"""

SHARED_CONTACT_ACCOUNTS_SQL = f"""WITH {_distinct("account_log")},
{_states("accounts")},
k AS (SELECT id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key FROM st WHERE next_ts IS NULL)
SELECT email_key, count(*) AS accounts, list_sort(list(id)) AS ids
FROM k WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY email_key HAVING count(*) >= 2
"""

EQUIVALENT_SQL.update(
    {
        "discover_change_logs": DISCOVER_CHANGE_LOGS_SQL,
        "event_positions": EVENT_POSITIONS_SQL,
        "clean_change_logs": CLEAN_CHANGE_LOGS_SQL,
        "domain_record_counts": DOMAIN_RECORD_COUNTS_SQL,
        "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
        "event_quality_report": EVENT_QUALITY_REPORT_SQL,
        "zero_length_versions": ZERO_LENGTH_VERSIONS_SQL,
        "daily_activity_counts": DAILY_ACTIVITY_COUNTS_SQL,
        "record_lifecycles": RECORD_LIFECYCLES_SQL,
        "closed_card_activity": CLOSED_CARD_ACTIVITY_SQL,
        "credit_limit_breaches": CREDIT_LIMIT_BREACHES_SQL,
        "contact_change_counts": CONTACT_CHANGE_COUNTS_SQL,
        "shared_contact_accounts": SHARED_CONTACT_ACCOUNTS_SQL,
    }
)


# Joins of current states and of versions.
_CUR3 = f"""{_distinct("account_log", "aev")},
{_states("accounts", "ast", "aev")},
{_distinct("card_log", "cev")},
{_states("cards", "cst", "cev")},
{_distinct("savings_log", "sev")},
{_states("savings_accounts", "sst", "sev")},
a AS (SELECT id AS acc_id, ts AS acc_last_ts, account_id AS acc_account_id, name AS acc_name, address AS acc_address,
        phone_number AS acc_phone_number, email AS acc_email, card_id AS acc_card_id,
        savings_account_id AS acc_savings_account_id FROM ast WHERE next_ts IS NULL),
c AS (SELECT id AS card_rec_id, ts AS card_last_ts, card_id AS card_card_id, card_number AS card_card_number,
        credit_used AS card_credit_used, monthly_limit AS card_monthly_limit, status AS card_status
      FROM cst WHERE next_ts IS NULL),
s AS (SELECT id AS sav_id, ts AS sav_last_ts, savings_account_id AS sav_savings_account_id, balance AS sav_balance,
        interest_rate_percent AS sav_interest_rate_percent, status AS sav_status FROM sst WHERE next_ts IS NULL)"""

CURRENT_STATE_TABLES_SQL = f"""WITH {_CUR3}
SELECT * FROM a JOIN c ON acc_card_id = card_card_id AND acc_card_id <> ''
JOIN s ON acc_savings_account_id = sav_savings_account_id AND acc_savings_account_id <> ''
"""

CURRENT_ACCOUNTS_WITH_CARDS_SQL = f"""WITH {_CUR3}
SELECT * EXCLUDE (acc_last_ts, card_last_ts) FROM a JOIN c ON acc_card_id = card_card_id AND acc_card_id <> ''
"""


def _version_pairs(child: str, key: str, prefix: str, overlap: bool) -> str:
    table = _FIELDS[child][0]
    vs = """SELECT id, seq, {key},
      to_timestamp(floor(ts / 1000)) AS eff_from,
      coalesce(to_timestamp(floor(next_ts / 1000)), TIMESTAMPTZ '2999-12-31 00:00:00+00') AS eff_to
    FROM {src} WHERE {key} IS NOT NULL AND {key} <> ''"""
    head = f"""WITH {_distinct("account_log", "aev")},
{_states("accounts", "ast", "aev")},
{_distinct(table, "cev")},
{_states(child, "cst", "cev")},
av AS ({vs.format(key=key, src="ast")}),
cv AS ({vs.format(key=key, src="cst")})
"""
    if overlap:
        return head + f"""SELECT av.id AS acc_id, av.seq AS acc_seq, cv.id AS {prefix}_rec_id, cv.seq AS {prefix}_seq, av.{key},
  greatest(av.eff_from, cv.eff_from) AS valid_from, least(av.eff_to, cv.eff_to) AS valid_to
FROM av JOIN cv ON av.{key} = cv.{key}
WHERE greatest(av.eff_from, cv.eff_from) < least(av.eff_to, cv.eff_to)
"""
    return head + f"""SELECT av.id AS acc_id, av.seq AS acc_seq, cv.id AS {prefix}_rec_id, cv.seq AS {prefix}_seq, av.{key},
  av.eff_from, av.eff_to AS acc_eff_to, cv.eff_to AS {prefix}_eff_to
FROM av JOIN cv ON av.{key} = cv.{key} AND av.eff_from = cv.eff_from
"""


EQUIVALENT_SQL.update(
    {
        "current_state_tables": CURRENT_STATE_TABLES_SQL,
        "current_accounts_with_cards": CURRENT_ACCOUNTS_WITH_CARDS_SQL,
        "same_start_card_pairs": _version_pairs("cards", "card_id", "card", False),
        "same_start_savings_pairs": _version_pairs("savings_accounts", "savings_account_id", "sav", False),
        "overlapping_card_versions": _version_pairs("cards", "card_id", "card", True),
        "overlapping_savings_versions": _version_pairs("savings_accounts", "savings_account_id", "sav", True),
    }
)


def _per_second(domain: str, src: str) -> str:
    """Per record and second, the state after the second's last event."""
    fields = ", ".join(_names(domain))
    return f"""SELECT id, t, {fields} FROM (
    SELECT *, floor(ts / 1000)::BIGINT AS t,
      row_number() OVER (PARTITION BY id, floor(ts / 1000) ORDER BY ts DESC, seq DESC) AS rk
    FROM {src}) WHERE rk = 1"""


ACCOUNT_TIMELINE_SQL = f"""WITH {_distinct("account_log", "aev")},
{_states("accounts", "ast", "aev")},
{_distinct("card_log", "cev")},
{_states("cards", "cst", "cev")},
{_distinct("savings_log", "sev")},
{_states("savings_accounts", "sst", "sev")},
a1 AS ({_per_second("accounts", "ast")}),
c1 AS ({_per_second("cards", "cst")}),
s1 AS ({_per_second("savings_accounts", "sst")}),
ccand AS (SELECT DISTINCT c.t, c.card_id AS k, a.id AS acc_id FROM c1 c JOIN a1 a ON a.card_id = c.card_id
          WHERE c.card_id <> ''),
cchk AS (SELECT x.acc_id, x.t FROM ccand x ASOF JOIN a1 a ON a.id = x.acc_id AND a.t <= x.t WHERE a.card_id = x.k),
scand AS (SELECT DISTINCT s.t, s.savings_account_id AS k, a.id AS acc_id FROM s1 s
          JOIN a1 a ON a.savings_account_id = s.savings_account_id WHERE s.savings_account_id <> ''),
schk AS (SELECT x.acc_id, x.t FROM scand x ASOF JOIN a1 a ON a.id = x.acc_id AND a.t <= x.t
         WHERE a.savings_account_id = x.k),
inst AS (SELECT id AS acc_id, t FROM a1 UNION SELECT * FROM cchk UNION SELECT * FROM schk),
ia AS (SELECT i.acc_id, i.t, a.account_id, a.name, a.address, a.phone_number, a.email, a.card_id, a.savings_account_id
       FROM inst i ASOF JOIN a1 a ON a.id = i.acc_id AND a.t <= i.t),
ic AS (SELECT ia.acc_id, ia.t, arg_max(c1, (c1.t, c1.id)) AS c FROM ia JOIN c1
       ON c1.card_id = ia.card_id AND ia.card_id <> '' AND c1.t <= ia.t GROUP BY ia.acc_id, ia.t),
isv AS (SELECT ia.acc_id, ia.t, arg_max(s1, (s1.t, s1.id)) AS s FROM ia JOIN s1
       ON s1.savings_account_id = ia.savings_account_id AND ia.savings_account_id <> '' AND s1.t <= ia.t
       GROUP BY ia.acc_id, ia.t),
nx AS (SELECT ia.*, lead(ia.t) OVER (PARTITION BY ia.acc_id ORDER BY ia.t) AS next_t FROM ia)
SELECT nx.acc_id, to_timestamp(nx.t) AS valid_from,
  coalesce(to_timestamp(next_t), TIMESTAMPTZ '2999-12-31 00:00:00+00') AS valid_to,
  CASE WHEN next_t IS NULL THEN 1 ELSE 0 END AS is_current,
  nx.account_id AS acc_account_id, nx.name AS acc_name, nx.address AS acc_address,
  nx.phone_number AS acc_phone_number, nx.email AS acc_email, nx.card_id AS acc_card_id,
  nx.savings_account_id AS acc_savings_account_id,
  c.id AS card_rec_id, c.card_id AS card_card_id, c.card_number AS card_card_number,
  c.credit_used AS card_credit_used, c.monthly_limit AS card_monthly_limit, c.status AS card_status,
  s.id AS sav_id, s.savings_account_id AS sav_savings_account_id, s.balance AS sav_balance,
  s.interest_rate_percent AS sav_interest_rate_percent, s.status AS sav_status
FROM nx LEFT JOIN ic ON ic.acc_id = nx.acc_id AND ic.t = nx.t
LEFT JOIN isv ON isv.acc_id = nx.acc_id AND isv.t = nx.t
"""

_AS_OF_MS = 1751328000000

ACCOUNTS_AS_OF_SQL = f"""WITH {_distinct("account_log")},
{_states("accounts", "st", "(SELECT * FROM ev WHERE ts <= " + str(_AS_OF_MS) + ")")}
SELECT id, ts AS as_of_ts, {", ".join(_names("accounts"))} FROM st WHERE next_ts IS NULL
"""

BANK_SNAPSHOT_AS_OF_SQL = f"""WITH {_distinct("account_log", "aev")},
{_states("accounts", "ast", "(SELECT * FROM aev WHERE ts <= " + str(_AS_OF_MS) + ")")},
{_distinct("card_log", "cev")},
{_states("cards", "cst", "(SELECT * FROM cev WHERE ts <= " + str(_AS_OF_MS) + ")")},
{_distinct("savings_log", "sev")},
{_states("savings_accounts", "sst", "(SELECT * FROM sev WHERE ts <= " + str(_AS_OF_MS) + ")")},
a AS (SELECT * FROM ast WHERE next_ts IS NULL),
c AS (SELECT card_id, arg_max(cst, (ts, id)) AS r FROM cst WHERE next_ts IS NULL AND card_id <> '' GROUP BY card_id),
s AS (SELECT savings_account_id, arg_max(sst, (ts, id)) AS r FROM sst WHERE next_ts IS NULL
      AND savings_account_id <> '' GROUP BY savings_account_id)
SELECT a.id AS acc_id, a.account_id AS acc_account_id, a.name AS acc_name, a.address AS acc_address,
  a.phone_number AS acc_phone_number, a.email AS acc_email, a.card_id AS acc_card_id,
  a.savings_account_id AS acc_savings_account_id,
  c.r.id AS card_rec_id, c.r.card_id AS card_card_id, c.r.card_number AS card_card_number,
  c.r.credit_used AS card_credit_used, c.r.monthly_limit AS card_monthly_limit, c.r.status AS card_status,
  s.r.id AS sav_id, s.r.savings_account_id AS sav_savings_account_id, s.r.balance AS sav_balance,
  s.r.interest_rate_percent AS sav_interest_rate_percent, s.r.status AS sav_status
FROM a LEFT JOIN c ON c.card_id = a.card_id LEFT JOIN s ON s.savings_account_id = a.savings_account_id
"""

EQUIVALENT_SQL.update(
    {
        "account_timeline": ACCOUNT_TIMELINE_SQL,
        "accounts_as_of": ACCOUNTS_AS_OF_SQL,
        "bank_snapshot_as_of": BANK_SNAPSHOT_AS_OF_SQL,
    }
)


def _runs(domain: str, src: str, cols: list[str], name: str = "g") -> str:
    """CTE numbering runs of consecutive versions equal in ``cols`` (gaps and islands)."""
    lags = ", ".join(f"lag({c}) OVER (PARTITION BY id ORDER BY ts, seq) AS _pv_{c}" for c in cols)
    diff = " OR ".join(f"{c} IS DISTINCT FROM _pv_{c}" for c in cols)
    return f"""{name}0 AS (
  SELECT *, {lags},
    to_timestamp(floor(ts / 1000)) AS eff_from,
    coalesce(to_timestamp(floor(next_ts / 1000)), TIMESTAMPTZ '2999-12-31 00:00:00+00') AS eff_to
  FROM {src}
),
{name} AS (
  SELECT *, sum(CASE WHEN event_no = 1 OR {diff} THEN 1 ELSE 0 END)
    OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM {name}0
)"""


ACCOUNT_LINK_INTERVALS_SQL = f"""WITH {_distinct("account_log")},
{_states("accounts")},
{_runs("accounts", "st", ["card_id"], "gc")},
{_runs("accounts", "st", ["savings_account_id"], "gs")}
SELECT id, 'card' AS link_type, any_value(card_id) AS link_value, min(eff_from) AS valid_from,
  max(eff_to) AS valid_to, count(*) AS versions
FROM gc WHERE card_id IS NOT NULL AND card_id <> '' GROUP BY id, grp
UNION ALL
SELECT id, 'savings', any_value(savings_account_id), min(eff_from), max(eff_to), count(*)
FROM gs WHERE savings_account_id IS NOT NULL AND savings_account_id <> '' GROUP BY id, grp
"""

SAVINGS_RATE_PERIODS_SQL = f"""WITH {_distinct("savings_log")},
{_states("savings_accounts")},
{_runs("savings_accounts", "st", ["interest_rate_percent"])}
SELECT id, any_value(interest_rate_percent) AS rate, min(eff_from) AS valid_from, max(eff_to) AS valid_to,
  count(*) AS versions
FROM g GROUP BY id, grp
"""


def _compacted(i: int, domain: str) -> str:
    cols = _names(domain)
    obj = _json_no_nulls("{" + ", ".join(f"'{c}': {c}" for c in sorted(cols)) + "}")
    return f"""SELECT '{domain}' AS domain, id, min(eff_from) AS valid_from, max(eff_to) AS valid_to, count(*) AS versions,
  CASE WHEN grp = max(grp) OVER (PARTITION BY id) THEN 1 ELSE 0 END AS is_current,
  any_value({obj}) AS state_json
FROM g{i} GROUP BY id, grp"""


COMPACTED_HISTORY_SQL = (
    "WITH "
    + ",\n".join(
        f"{_distinct(t, f'ev{i}')},\n{_states(d, f'st{i}', f'ev{i}')},\n{_runs(d, f'st{i}', _names(d), f'g{i}')}"
        for i, (d, t) in enumerate(_DOMAIN_TABLES)
    )
    + "\n"
    + "\nUNION ALL\n".join(_compacted(i, d) for i, (d, _) in enumerate(_DOMAIN_TABLES))
)

CARD_STATUS_DURATIONS_SQL = f"""WITH {_distinct("card_log")},
{_states("cards")},
b AS (SELECT *, lag(status) OVER (PARTITION BY id ORDER BY ts, seq) AS pv FROM st)
SELECT id, status, sum(coalesce(next_ts, greatest(1767225600000, ts)) - ts) AS duration_ms,
  count(*) FILTER (WHERE event_no = 1 OR status IS DISTINCT FROM pv) AS periods
FROM b WHERE status IS NOT NULL GROUP BY id, status
"""

_MONTHS = """m AS (SELECT epoch_ms(make_timestamp(2025, 1, 1, 0, 0, 0) + to_months(i)) AS me,
  CAST(make_timestamp(2025, 1, 1, 0, 0, 0) + to_months(i - 1) AS DATE) AS month FROM range(1, 13) r(i))"""

MONTH_END_SAVINGS_BALANCES_SQL = f"""WITH {_distinct("savings_log")},
{_states("savings_accounts")},
{_MONTHS}
SELECT id, month, balance, interest_rate_percent, status
FROM st JOIN m ON st.ts < m.me AND (st.next_ts IS NULL OR st.next_ts >= m.me)
"""

MONTH_END_CARD_UTILIZATION_SQL = f"""WITH {_distinct("card_log")},
{_states("cards")},
{_MONTHS}
SELECT id, month, credit_used, monthly_limit, status,
  CASE WHEN monthly_limit <> 0 THEN credit_used / monthly_limit END AS utilization
FROM st JOIN m ON st.ts < m.me AND (st.next_ts IS NULL OR st.next_ts >= m.me)
"""

EQUIVALENT_SQL.update(
    {
    }
)


def _text_map(cols: list[str], prefix: str = "") -> str:
    items = ", ".join(f"{{'k': '{c}', 'v': CAST({prefix}{c} AS VARCHAR)}}" for c in sorted(cols))
    return f"map_from_entries(list_filter([{items}], lambda x: x.v IS NOT NULL))"


def _links(domain: str) -> str:
    keys = [k for k in ("card_id", "savings_account_id") if k in _names(domain)]
    if domain == "cards":
        keys = ["card_id"]
    elif domain == "savings_accounts":
        keys = ["savings_account_id"]
    return _text_map(keys)


GENERIC_CURRENT_STATE_SQL = _per_domain(
    "SELECT '{d}' AS domain, id, ts AS last_ts, {{state{i}}} AS state, {{links{i}}} AS links FROM st{i} "
    "WHERE next_ts IS NULL"
).format(
    **{f"state{i}": _text_map(_names(d)) for i, (d, _) in enumerate(_DOMAIN_TABLES)},
    **{f"links{i}": _links(d) for i, (d, _) in enumerate(_DOMAIN_TABLES)},
)

GENERIC_HISTORY_SQL = _per_domain(
    "SELECT '{d}' AS domain, id, seq, to_timestamp(floor(ts / 1000)) AS eff_from, "
    "coalesce(to_timestamp(floor(next_ts / 1000)), TIMESTAMPTZ '2999-12-31 00:00:00+00') AS eff_to, "
    "CASE WHEN next_ts IS NULL THEN 1 ELSE 0 END AS is_current, {{state{i}}} AS state FROM st{i}"
).format(**{f"state{i}": _text_map(_names(d)) for i, (d, _) in enumerate(_DOMAIN_TABLES)})

HISTORY_TABLES_SQL = _per_domain(
    "SELECT '{d}' AS domain, id, seq, to_timestamp(floor(ts / 1000)) AS eff_from, "
    "coalesce(to_timestamp(floor(next_ts / 1000)), TIMESTAMPTZ '2999-12-31 00:00:00+00') AS eff_to, "
    "CASE WHEN next_ts IS NULL THEN 1 ELSE 0 END AS is_current, {{ck{i}}} AS card_id, {{sk{i}}} AS savings_account_id, "
    "{{js{i}}} AS state_json FROM st{i}"
).format(
    **{f"ck{i}": ("card_id" if d in ("accounts", "cards") else "CAST(NULL AS VARCHAR)") for i, (d, _) in enumerate(_DOMAIN_TABLES)},
    **{
        f"sk{i}": ("savings_account_id" if d in ("accounts", "savings_accounts") else "CAST(NULL AS VARCHAR)")
        for i, (d, _) in enumerate(_DOMAIN_TABLES)
    },
    **{
        f"js{i}": _json_no_nulls("{" + ", ".join(f"'{c}': {c}" for c in sorted(_names(d))) + "}")
        for i, (d, _) in enumerate(_DOMAIN_TABLES)
    },
)


def _payload_rows(i: int, d: str) -> str:
    parts = []
    for section in ("data", "set"):
        fields = [f for f, h, _ in _FIELDS[d][1] if ("d" if section == "data" else "s") in h]
        col = 'data' if section == "data" else '"set"'
        items = ", ".join(
            f"{{'section': '{section}', 'field': '{f}', 'value': CAST({col}.{f} AS VARCHAR)}}" for f in fields
        )
        parts.append(f"[{items}]")
    return f"""SELECT '{d}' AS domain, seq, id, e.section, e.field, e.value FROM (
  SELECT seq, id, unnest(list_filter(list_concat({parts[0]}, {parts[1]}), lambda x: x.value IS NOT NULL)) AS e
  FROM ev{i})"""


PAYLOAD_FIELD_VALUES_SQL = (
    "WITH "
    + ",\n".join(_distinct(t, f"ev{i}") for i, (d, t) in enumerate(_DOMAIN_TABLES))
    + "\n"
    + "\nUNION ALL\n".join(_payload_rows(i, d) for i, (d, _) in enumerate(_DOMAIN_TABLES))
)


def _audit_rows(i: int, d: str) -> str:
    fields = [(f, c) for f, h, c in _FIELDS[d][1] if "s" in h]
    lags = ", ".join(f"lag({f}) OVER (PARTITION BY id ORDER BY ts, seq) AS b_{f}" for f, _ in fields)
    items = ", ".join(
        f"CASE WHEN \"set\".{f} IS NOT NULL AND CAST(\"set\".{f} AS {c or 'VARCHAR'}) "
        f"IS DISTINCT FROM CAST(b_{f} AS {c or 'VARCHAR'}) "
        f"THEN {{'field': '{f}', 'old_value': CAST(b_{f} AS VARCHAR), "
        f"'new_value': CAST(CAST(\"set\".{f} AS {c or 'VARCHAR'}) AS VARCHAR)}} END"
        for f, c in fields
    )
    return f"""SELECT '{d}' AS domain, seq, id, ts, e.field, e.old_value, e.new_value FROM (
  SELECT seq, id, ts, unnest(list_filter([{items}], lambda x: x IS NOT NULL)) AS e
  FROM (SELECT *, {lags} FROM st{i}))"""


FIELD_CHANGE_AUDIT_SQL = (
    "WITH "
    + ",\n".join(f"{_distinct(t, f'ev{i}')},\n{_states(d, f'st{i}', f'ev{i}')}" for i, (d, t) in enumerate(_DOMAIN_TABLES))
    + "\n"
    + "\nUNION ALL\n".join(_audit_rows(i, d) for i, (d, _) in enumerate(_DOMAIN_TABLES))
)

EQUIVALENT_SQL.update(
    {
        "generic_current_state": GENERIC_CURRENT_STATE_SQL,
        "generic_history": GENERIC_HISTORY_SQL,
        "history_tables": HISTORY_TABLES_SQL,
        "payload_field_values": PAYLOAD_FIELD_VALUES_SQL,
        "field_change_audit": FIELD_CHANGE_AUDIT_SQL,
    }
)


_LINKS = f"""{_distinct("account_log", "aev")},
{_states("accounts", "ast", "aev")},
{_distinct("card_log", "cev")},
{_states("cards", "cst", "cev")},
{_distinct("savings_log", "sev")},
{_states("savings_accounts", "sst", "sev")}"""

DANGLING_LINKS_SQL = f"""WITH {_LINKS}
SELECT id, 'card' AS link_type, card_id AS link_value, min(ts) AS first_ts, count(*) AS versions
FROM ast WHERE card_id IS NOT NULL AND card_id <> ''
  AND card_id NOT IN (SELECT card_id FROM cst WHERE card_id IS NOT NULL)
GROUP BY id, card_id
UNION ALL
SELECT id, 'savings', savings_account_id, min(ts), count(*)
FROM ast WHERE savings_account_id IS NOT NULL AND savings_account_id <> ''
  AND savings_account_id NOT IN (SELECT savings_account_id FROM sst WHERE savings_account_id IS NOT NULL)
GROUP BY id, savings_account_id
"""

UNLINKED_RECORDS_SQL = f"""WITH {_LINKS}
SELECT 'cards' AS domain, id, arg_max_null(card_id, (ts, seq)) AS key_value, min(ts) AS first_ts FROM cst
WHERE id NOT IN (SELECT id FROM cst WHERE card_id IN (SELECT card_id FROM ast WHERE card_id <> ''))
GROUP BY id
UNION ALL
SELECT 'savings_accounts', id, arg_max_null(savings_account_id, (ts, seq)), min(ts) FROM sst
WHERE id NOT IN (SELECT id FROM sst WHERE savings_account_id IN
  (SELECT savings_account_id FROM ast WHERE savings_account_id <> ''))
GROUP BY id
"""

CONCURRENT_ACTIVE_CARDS_SQL = f"""WITH {_LINKS},
per AS (SELECT id, ts, coalesce(next_ts, 1767225600000) AS e FROM cst WHERE status = 'ACTIVE'),
holds AS (SELECT DISTINCT a.id AS acc_id, c.id AS card FROM ast a JOIN cst c ON a.card_id = c.card_id
          WHERE a.card_id <> ''),
pairs AS (SELECT x.acc_id, x.card AS card_a, y.card AS card_b FROM holds x JOIN holds y
          ON x.acc_id = y.acc_id AND x.card < y.card)
SELECT acc_id, card_a, card_b, sum(least(pa.e, pb.e) - greatest(pa.ts, pb.ts)) AS overlap_ms
FROM pairs JOIN per pa ON pa.id = card_a JOIN per pb ON pb.id = card_b
WHERE least(pa.e, pb.e) > greatest(pa.ts, pb.ts)
GROUP BY ALL
"""

EQUIVALENT_SQL.update(
    {
    }
)


def _current_json(i: int, d: str) -> str:
    obj = _json_no_nulls("{" + ", ".join(f"'{c}': {c}" for c in sorted(_names(d))) + "}")
    ck = "card_id" if d in ("accounts", "cards") else "CAST(NULL AS VARCHAR)"
    sk = "savings_account_id" if d in ("accounts", "savings_accounts") else "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT '{d}' AS domain, id, ts AS last_ts, {ck} AS card_id, {sk} AS savings_account_id, "
        f"{obj} AS state_json FROM st{i} WHERE next_ts IS NULL"
    )


CURRENT_STATE_UPSERT_SQL = (
    "WITH "
    + ",\n".join(f"{_distinct(t, f'ev{i}')},\n{_states(d, f'st{i}', f'ev{i}')}" for i, (d, t) in enumerate(_DOMAIN_TABLES))
    + "\n"
    + "\nUNION ALL\n".join(_current_json(i, d) for i, (d, _) in enumerate(_DOMAIN_TABLES))
)

EQUIVALENT_SQL.update(
    {
    }
)


BALANCE_RECONCILIATION_SQL = f"""WITH {_TX.replace("tx AS (", "tx0 AS (")},
allv AS (
  SELECT domain, id, seq, ts, after AS v, CASE WHEN before IS NOT NULL AND after IS NOT NULL AND before <> after
    AND data IS NULL THEN after - before END AS amt FROM (SELECT * FROM cv UNION ALL SELECT * FROM sv)
)
SELECT domain, id, arg_min(v, (ts, seq)) AS first_value, arg_max(v, (ts, seq)) AS last_value,
  coalesce(sum(amt), 0) AS tx_sum, count(amt) AS tx_count,
  abs(coalesce(sum(amt), 0) - (arg_max(v, (ts, seq)) - arg_min(v, (ts, seq))))
    <= greatest(abs(arg_max(v, (ts, seq))), abs(arg_min(v, (ts, seq))), 1.0) * 1e-6 AS balanced
FROM allv WHERE v IS NOT NULL GROUP BY domain, id
"""


LATE_ARRIVALS_SQL = (
    "WITH "
    + ",\n".join(
        f"""{_distinct(t, f'ev{i}')},
p{i} AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS pos FROM ev{i})"""
        for i, (d, t) in enumerate(_DOMAIN_TABLES)
    )
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{d}' AS domain, a.seq, a.id, a.ts, a.ingested_at, count(*) AS overtaken,
  epoch_us(a.ingested_at) // 1000 - a.ts AS delay_ms
FROM p{i} a JOIN p{i} b ON a.id = b.id AND b.pos > a.pos AND b.ingested_at < a.ingested_at
GROUP BY a.seq, a.id, a.ts, a.ingested_at"""
        for i, (d, _) in enumerate(_DOMAIN_TABLES)
    )
)

EQUIVALENT_SQL["late_arrivals"] = LATE_ARRIVALS_SQL


# Epoch milliseconds of 2026-01-01 UTC, and of 90 days before.
_YEAR_END, _IDLE_SINCE = 1767225600000, 1759449600000


def _state_object(d: str, prefix: str = "") -> str:
    return _json_no_nulls("{" + ", ".join(f"'{c}': {prefix}{c}" for c in sorted(_names(d))) + "}")


DORMANT_RECORDS_SQL = (
    "WITH "
    + ",\n".join(f"{_distinct(t, f'ev{i}')},\n{_states(d, f'st{i}', f'ev{i}')}" for i, (d, t) in enumerate(_DOMAIN_TABLES))
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{d}' AS domain, id, ts AS last_ts, ({_YEAR_END} - ts) // 86400000 AS idle_days, {_state_object(d)} AS state_json
FROM st{i} WHERE ts < {_IDLE_SINCE} AND (next_ts IS NULL OR next_ts >= {_YEAR_END})"""
        for i, (d, _) in enumerate(_DOMAIN_TABLES)
    )
)

LATE_ARRIVAL_REPORT_BY_DAY_SQL = (
    "WITH "
    + ",\n".join(
        f"""{_distinct(t, f'ev{i}')},
m{i} AS (SELECT ts, epoch_us(ingested_at) // 1000 - ts AS delay, coalesce(min(ingested_at) OVER (
  PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < ingested_at, false) AS late FROM ev{i})"""
        for i, (_, t) in enumerate(_DOMAIN_TABLES)
    )
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{d}' AS domain, CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS events,
  count(*) FILTER (WHERE late) AS overtaken, CAST(median(delay) FILTER (WHERE late) AS DOUBLE) AS median_delay_ms
FROM m{i} GROUP BY ALL"""
        for i, (d, _) in enumerate(_DOMAIN_TABLES)
    )
)

SAVINGS_FUNDED_REPAYMENTS_SQL = f"""WITH {_OWN},
c AS (SELECT *, credit_used - lag(credit_used) OVER (PARTITION BY id ORDER BY ts, seq) AS amount FROM cst),
s AS (SELECT *, balance - lag(balance) OVER (PARTITION BY id ORDER BY ts, seq) AS amount FROM sst)
SELECT co.owner_id, c.ts, c.id AS card_rec_id, c.seq AS card_seq, s.id AS sav_id, s.seq AS sav_seq,
  CAST(-c.amount AS DOUBLE) AS repaid, CAST(-s.amount AS DOUBLE) AS withdrawn
FROM c JOIN cown co ON co.seq = c.seq JOIN sown so ON so.owner_id = co.owner_id AND so.ts = co.ts JOIN s ON s.seq = so.seq
WHERE c.credit_used = 0 AND c.amount <> 0 AND c.data IS NULL AND s.amount < 0 AND s.data IS NULL
"""


def _linked_states(i: int, d: str, key: str) -> str:
    """CTEs with the changes of one link and the linked record's state at each."""
    return f"""ch{i} AS (SELECT * FROM (
  SELECT id AS acc_id, seq, ts, nullif({key}, '') AS new_link,
    nullif(lag({key}) OVER (PARTITION BY id ORDER BY ts, seq), '') AS old_link FROM st0
) WHERE old_link IS DISTINCT FROM new_link),
at{i} AS (
  SELECT ch.seq, c.{key} AS link, arg_max({{'id': c.id, 'js': {_state_object(d, "c.")}}}, (c.ts, c.id)) AS rec
  FROM ch{i} ch JOIN st{i} c ON c.{key} IN (ch.old_link, ch.new_link) AND c.ts <= ch.ts AND (c.next_ts IS NULL OR ch.ts < c.next_ts)
  GROUP BY ALL
)"""


_LINKED_TYPES = ((1, "cards", "card_id", "card"), (2, "savings_accounts", "savings_account_id", "savings"))

LINK_CHANGE_AUDIT_SQL = (
    "WITH "
    + ",\n".join(f"{_distinct(t, f'ev{i}')},\n{_states(d, f'st{i}', f'ev{i}')}" for i, (d, t) in enumerate(_DOMAIN_TABLES))
    + ",\n"
    + ",\n".join(_linked_states(i, d, key) for i, d, key, _ in _LINKED_TYPES)
    + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT acc_id, ch.seq, ts, '{name}' AS link_type, old_link, new_link, o.rec.id AS old_rec_id,
  o.rec.js AS old_state_json, n.rec.id AS new_rec_id, n.rec.js AS new_state_json
FROM ch{i} ch LEFT JOIN at{i} o ON o.seq = ch.seq AND o.link = old_link LEFT JOIN at{i} n ON n.seq = ch.seq AND n.link = new_link"""
        for i, _, _, name in _LINKED_TYPES
    )
)

EQUIVALENT_SQL.update(
    {
        "dormant_records": DORMANT_RECORDS_SQL,
        "late_arrival_report_by_day": LATE_ARRIVAL_REPORT_BY_DAY_SQL,
    }
)

MONTHLY_INTEREST_ACCRUAL_SQL = f"""WITH {_distinct("savings_log")},
{_states("savings_accounts")},
m AS (SELECT CAST(TIMESTAMP '2025-01-01' + to_months(i) AS DATE) AS month, epoch_ms(TIMESTAMP '2025-01-01' + to_months(i)) AS a,
  epoch_ms(TIMESTAMP '2025-01-01' + to_months(i + 1)) AS b FROM generate_series(0, 11) t(i)),
h AS (SELECT id, month, balance, interest_rate_percent AS rate, least(coalesce(next_ts, {_YEAR_END}), {_YEAR_END}, b) - greatest(ts, a) AS held
  FROM st, m WHERE status = 'ACTIVE' AND balance IS NOT NULL AND interest_rate_percent IS NOT NULL)
SELECT id, month, CAST(sum(held) AS BIGINT) AS accrued_ms, sum(balance * held) / sum(held) AS average_balance,
  sum(balance * rate / 100 * held / 31536000000) AS interest FROM h WHERE held > 0 GROUP BY ALL
"""


def _state_delta(d: str, t: str) -> str:
    names = sorted(_names(d))
    differs = ", ".join(f"CASE WHEN o.{n} IS DISTINCT FROM n.{n} THEN '{n}' END" for n in names)
    loads = ",\n".join(
        f"{name}_ev AS (SELECT * FROM ev WHERE ingested_at < TIMESTAMPTZ '{day} 00:00:00+00'),\n{_states(d, f'{name}_st', f'{name}_ev')}"
        for name, day in (("old", "2025-10-01"), ("new", "2025-11-01"))
    )
    return f"""SELECT * FROM (WITH {_distinct(t)},
{loads}
SELECT '{d}' AS domain, n.id, list_filter([{differs}], lambda x: x IS NOT NULL) AS changed_fields,
  CASE WHEN o.id IS NOT NULL THEN {_state_object(d, "o.")} END AS old_state_json, {_state_object(d, "n.")} AS new_state_json
FROM (SELECT * FROM new_st WHERE next_ts IS NULL) n LEFT JOIN (SELECT * FROM old_st WHERE next_ts IS NULL) o ON o.id = n.id
WHERE o.id IS NULL OR len(changed_fields) > 0)"""


CURRENT_STATE_DELTA_SQL = "\nUNION ALL\n".join(_state_delta(d, t) for d, t in _DOMAIN_TABLES)

EQUIVALENT_SQL.update({"current_state_delta": CURRENT_STATE_DELTA_SQL})


# Transactions of cards and savings accounts with the account that owns the instrument then.
_OWNED_TX = f"""{_OWN},
moved AS (
  SELECT 'cards' AS domain, id, seq, ts, CAST(lag(credit_used) OVER (PARTITION BY id ORDER BY ts, seq) AS DOUBLE) AS before, CAST(credit_used AS DOUBLE) AS after FROM cst
  UNION ALL SELECT 'savings_accounts', id, seq, ts, lag(balance) OVER (PARTITION BY id ORDER BY ts, seq), balance FROM sst
),
otx AS (
  SELECT m.*, after - before AS amount, o.owner_id FROM moved m JOIN owned o ON o.domain = m.domain AND o.seq = m.seq WHERE before <> after
)"""

MONTHLY_ACCOUNT_STATEMENTS_SQL = f"""WITH {_OWNED_TX}
SELECT owner_id AS acc_id, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, domain, id, count(*) AS n,
  first(before ORDER BY ts, seq) AS opening, last(after ORDER BY ts, seq) AS closing,
  sum(greatest(amount, 0)) AS gross_in, sum(least(amount, 0)) AS gross_out
FROM otx WHERE owner_id IS NOT NULL GROUP BY ALL
"""

TRANSACTION_STAR_SCHEMA_SQL = f"""WITH {_OWNED_TX},
a AS (
  SELECT t.*, v.seq AS acc_seq, v.card_id, v.savings_account_id
  FROM otx t LEFT JOIN ast v ON v.id = t.owner_id AND v.ts <= t.ts AND (v.next_ts IS NULL OR t.ts < v.next_ts)
),
c AS (
  SELECT a.domain, a.seq, arg_max(v.seq, (v.ts, v.id)) AS card_seq
  FROM a JOIN cst v ON v.card_id = a.card_id AND v.card_id <> '' AND v.ts <= a.ts AND (v.next_ts IS NULL OR a.ts < v.next_ts) GROUP BY ALL
),
s AS (
  SELECT a.domain, a.seq, arg_max(v.seq, (v.ts, v.id)) AS sav_seq
  FROM a JOIN sst v ON v.savings_account_id = a.savings_account_id AND v.savings_account_id <> '' AND v.ts <= a.ts
    AND (v.next_ts IS NULL OR a.ts < v.next_ts) GROUP BY ALL
)
SELECT domain, seq, ts, amount, acc_seq, CASE WHEN domain = 'cards' THEN seq ELSE card_seq END AS card_seq,
  CASE WHEN domain = 'cards' THEN sav_seq ELSE seq END AS sav_seq
FROM a LEFT JOIN c USING (domain, seq) LEFT JOIN s USING (domain, seq)
"""


def _short_log(d: str, t: str) -> str:
    return f"""SELECT * FROM (WITH {_distinct(t)},
old AS (SELECT * FROM ev WHERE ts < {_AS_OF_MS}),
{_states(d, "st", "old")}
SELECT '{d}' AS domain, seq, id, 'c' AS op, ts, {_state_object(d)} AS data_json, NULL AS set_json FROM st WHERE next_ts IS NULL
UNION ALL SELECT '{d}', seq, id, op, ts, {_json_no_nulls("data")}, {_json_no_nulls('"set"')} FROM ev WHERE ts >= {_AS_OF_MS})"""


SHORTENED_CHANGE_LOGS_SQL = "\nUNION ALL\n".join(_short_log(d, t) for d, t in _DOMAIN_TABLES)


def _restated(d: str, t: str, field: str) -> str:
    value = lambda known: (
        f"""coalesce(last("set".{field} ORDER BY ts, seq) FILTER ({known} AND "set".{field} IS NOT NULL), first(data.{field} ORDER BY ts, seq) FILTER ({known}))"""
    )
    return f"""SELECT * FROM (WITH {_distinct(t)},
{_MONTHS},
e AS (SELECT *, epoch_us(ingested_at) < (me + 86400000) * 1000 AS known FROM ev JOIN m ON ts < me)
SELECT '{d}' AS domain, id, month, CAST({value("known")} AS DOUBLE) AS reported, CAST({value("true")} AS DOUBLE) AS restated,
  count(*) FILTER (NOT known) AS late_events
FROM e GROUP BY id, month) WHERE reported IS DISTINCT FROM restated"""


RESTATED_MONTH_ENDS_SQL = _restated("cards", "card_log", "credit_used") + "\nUNION ALL\n" + _restated("savings_accounts", "savings_log", "balance")

DAILY_BANK_POSITION_SQL = f"""WITH {_distinct("card_log", "cev")},
{_distinct("savings_log", "sev")},
{_states("cards", "cst", "cev")},
{_states("savings_accounts", "sst", "sev")},
d AS (SELECT CAST(TIMESTAMP '2025-01-01' + to_days(i) AS DATE) AS day, epoch_ms(TIMESTAMP '2025-01-01' + to_days(i)) AS ts FROM generate_series(0, 364) t(i)),
v AS (
  SELECT 'cards' AS domain, ts, coalesce(credit_used, 0) - coalesce(lag(credit_used) OVER (PARTITION BY id ORDER BY ts, seq), 0) AS x FROM cst
  UNION ALL SELECT 'savings_accounts', ts, coalesce(balance, 0) - coalesce(lag(balance) OVER (PARTITION BY id ORDER BY ts, seq), 0) FROM sst
  UNION ALL SELECT domain, ts, 0 FROM d, (VALUES ('cards'), ('savings_accounts')) n(domain)
),
r AS (SELECT DISTINCT domain, ts, sum(CAST(x AS DECIMAL(30, 4))) OVER (PARTITION BY domain ORDER BY ts) AS total FROM v)
SELECT domain, day, CAST(round(arg_max(total, r.ts), 2) AS DOUBLE) AS closing, CAST(round(min(total), 2) AS DOUBLE) AS lowest, CAST(round(max(total), 2) AS DOUBLE) AS highest
FROM r JOIN d ON r.ts >= d.ts AND r.ts < d.ts + 86400000 GROUP BY domain, day
"""

INSTRUMENT_OWNER_HISTORY_SQL = f"""WITH {_OWN},
runs AS (
  SELECT * FROM (SELECT 'card' AS link_type, * FROM card_runs UNION ALL SELECT 'savings', * FROM sav_runs) WHERE end_ts IS NULL OR start_ts < end_ts
),
t AS (SELECT link_type, value, start_ts AS ts FROM runs UNION SELECT link_type, value, end_ts FROM runs WHERE end_ts IS NOT NULL),
o AS (
  SELECT t.*, arg_max(r.acc_id, (r.start_ts, r.acc_id)) AS owner_id, count(r.acc_id) AS claims
  FROM t LEFT JOIN runs r ON r.link_type = t.link_type AND r.value = t.value AND r.start_ts <= t.ts AND (r.end_ts IS NULL OR t.ts < r.end_ts) GROUP BY ALL
),
b AS (SELECT *, owner_id IS DISTINCT FROM lag(owner_id) OVER w AS begins, lead(ts) OVER w AS next_ts FROM o WINDOW w AS (PARTITION BY link_type, value ORDER BY ts)),
g AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY link_type, value ORDER BY ts) AS n FROM b)
SELECT link_type, value AS link_id, min(ts) AS owned_from, last(next_ts ORDER BY ts) AS owned_to, owner_id, bool_or(claims > 1) AS contested
FROM g WHERE owner_id IS NOT NULL GROUP BY link_type, value, n, owner_id
"""

EQUIVALENT_SQL.update(
    {
        "monthly_account_statements": MONTHLY_ACCOUNT_STATEMENTS_SQL,
        "transaction_star_schema": TRANSACTION_STAR_SCHEMA_SQL,
        "shortened_change_logs": SHORTENED_CHANGE_LOGS_SQL,
    }
)
