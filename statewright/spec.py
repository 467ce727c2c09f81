"""Record types (domains) and how they relate.

A ``DomainSpec`` names a record type, the table that holds its change log and
the business keys that link it to other record types.  The banking
configuration below is the one the jobs use by default; ``specs_from_table``
reads the same information from a ``domain_specs`` table so that new record
types need no code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class DomainSpec:
    """One record type: its name, log table, record key and link keys."""

    domain: str
    log_table: str
    record_key: str = "id"
    link_keys: tuple[str, ...] = field(default_factory=tuple)
    parent_domain: str | None = None
    parent_link_key: str | None = None


ACCOUNTS = DomainSpec("accounts", "account_log", "id", ("card_id", "savings_account_id"))
CARDS = DomainSpec("cards", "card_log", "id", ("card_id",), "accounts", "card_id")
SAVINGS = DomainSpec(
    "savings_accounts", "savings_log", "id", ("savings_account_id",), "accounts", "savings_account_id"
)

# The three banking record types in their publishing order.
BANKING: tuple[DomainSpec, ...] = (ACCOUNTS, CARDS, SAVINGS)

# Every link key any banking domain carries, in output order.
LINK_KEYS: tuple[str, ...] = ("card_id", "savings_account_id")


def spec(domain: str) -> DomainSpec:
    """Return the banking spec of ``domain``."""
    for s in BANKING:
        if s.domain == domain:
            return s
    raise KeyError(domain)


def specs_from_table(specs: DataFrame) -> list[DomainSpec]:
    """Read domain specs from a small configuration table.

    The table has one row per record type, so collecting it is bounded by the
    number of configured types, not by the data.
    """
    rows = specs.select(
        "domain", "log_table", "record_key", "link_keys", "parent_domain", "parent_link_key"
    ).collect()
    return [
        DomainSpec(
            r["domain"],
            r["log_table"],
            r["record_key"] or "id",
            tuple(r["link_keys"] or ()),
            r["parent_domain"],
            r["parent_link_key"],
        )
        for r in sorted(rows, key=lambda r: r["domain"])
    ]
