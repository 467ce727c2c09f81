"""The 24 documented sample events (one account, two cards, one savings account).

Times are epoch milliseconds UTC.  Each event gets ``seq`` from its position
and arrives at its own time.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

ACCOUNT_DATA = "account_id string, name string, address string, phone_number string, email string"
ACCOUNT_SET = "address string, card_id string, email string, name string, phone_number string, savings_account_id string"
CARD_DATA = "card_id string, card_number string, credit_used bigint, monthly_limit bigint, status string"
CARD_SET = "credit_used bigint, monthly_limit bigint, status string"
SAV_DATA = "savings_account_id string, balance bigint, interest_rate_percent double, status string"
SAV_SET = "balance double, interest_rate_percent double, status string"

A = "a1globalid"
ACCOUNTS = [
    (A, "c", 1577863800000, {"account_id": "a1", "name": "Anthony", "address": "New York",
                             "phone_number": "12345678", "email": "anthony@somebank.com"}, None),
    (A, "u", 1577865600000, None, {"phone_number": "87654321"}),
    (A, "u", 1577890800000, None, {"savings_account_id": "sa1"}),
    (A, "u", 1577894400000, None, {"address": "Jakarta", "email": "anthony@anotherbank.com"}),
    (A, "u", 1577926800000, None, {"card_id": "c1"}),
    (A, "u", 1579078860000, None, {"card_id": ""}),
    (A, "u", 1579163400000, None, {"card_id": "c2"}),
]
CARDS = [
    ("c1globalid", "c", 1577926800000, {"card_id": "c1", "card_number": "11112222", "credit_used": 0,
                                        "monthly_limit": 30000, "status": "PENDING"}, None),
    ("c1globalid", "u", 1578159000000, None, {"status": "ACTIVE"}),
    ("c1globalid", "u", 1578313800000, None, {"credit_used": 12000}),
    ("c1globalid", "u", 1578420000000, None, {"credit_used": 19000}),
    ("c1globalid", "u", 1578654000000, None, {"credit_used": 0}),
    ("c1globalid", "u", 1579078800000, None, {"status": "CLOSED"}),
    ("c2globalid", "c", 1579163400000, {"card_id": "c2", "card_number": "12123434", "credit_used": 0,
                                        "monthly_limit": 70000, "status": "PENDING"}, None),
    ("c2globalid", "u", 1579298400000, None, {"status": "ACTIVE"}),
    ("c2globalid", "u", 1579361400000, None, {"credit_used": 37000}),
]
SAVINGS = [
    ("sa1globalid", "c", 1577890800000, {"savings_account_id": "sa1", "balance": 0,
                                         "interest_rate_percent": 1.5, "status": "ACTIVE"}, None),
    ("sa1globalid", "u", 1577955600000, None, {"balance": 15000.0}),
    ("sa1globalid", "u", 1578159060000, None, {"interest_rate_percent": 3.0}),
    ("sa1globalid", "u", 1578648600000, None, {"balance": 40000.0}),
    ("sa1globalid", "u", 1578654000000, None, {"balance": 21000.0}),
    ("sa1globalid", "u", 1579078860000, None, {"interest_rate_percent": 1.5}),
    ("sa1globalid", "u", 1579298460000, None, {"interest_rate_percent": 4.0}),
    ("sa1globalid", "u", 1579505400000, None, {"balance": 33000.0}),
]


def _schema(data: str, set_: str) -> str:
    return (
        f"id string, op string, ts bigint, data struct<{data}>, set struct<{set_}>, "
        "seq bigint, ingested_at timestamp"
    )


def _rows(events, seq_base):
    out = []
    for i, (rid, op, ts, data, patch) in enumerate(events):
        arrived = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc)
        out.append((rid, op, ts, data, patch, seq_base + i, arrived))
    return out


def write_sample(spark: SparkSession, folder: str) -> str:
    """Write the sample as ``account_log``, ``card_log`` and ``savings_log`` Parquet tables."""
    tables = {
        "account_log": (ACCOUNTS, _schema(ACCOUNT_DATA, ACCOUNT_SET), 1000),
        "card_log": (CARDS, _schema(CARD_DATA, CARD_SET), 2000),
        "savings_log": (SAVINGS, _schema(SAV_DATA, SAV_SET), 3000),
    }
    for name, (events, schema, base) in tables.items():
        spark.createDataFrame(_rows(events, base), schema).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
