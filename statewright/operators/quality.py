"""Capture-quality checks on change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statewright.operators.state import Domain, versions

LATE_AFTER_MS = 3_600_000

# Capture rules an event can break, in report order.
RULES = (
    "unknown_op",
    "no_payload",
    "both_payloads",
    "update_before_create",
    "repeated_create",
    "same_ms",
    "late",
)


def is_late(after_ms: int = LATE_AFTER_MS) -> F.Column:
    """Whether an event arrived more than ``after_ms`` after its time, to the microsecond."""
    return F.unix_micros("ingested_at") > (F.col("ts") + after_ms) * 1000


def _rules() -> dict[str, F.Column]:
    """For each capture rule whether an event breaks it, over versions of a record type."""
    has_data = F.col("data").isNotNull()
    has_set = F.col("set").isNotNull()
    first = F.col("event_no") == 1
    return {
        "unknown_op": ~F.coalesce(F.col("op").isin("c", "u"), F.lit(False)),
        "no_payload": ~has_data & ~has_set,
        "both_payloads": has_data & has_set,
        "update_before_create": first & ~has_data,
        "repeated_create": ~first & has_data,
        "same_ms": F.coalesce(F.col("prev_ts") == F.col("ts"), F.lit(False)) | F.coalesce(F.col("next_ts") == F.col("ts"), F.lit(False)),
        "late": is_late(),
    }


def rule_flags(dom: Domain) -> DataFrame:
    """Each distinct event with one boolean column per capture rule."""
    flags = [broken.alias(rule) for rule, broken in _rules().items()]
    return versions(dom, fields=[]).select(F.lit(dom.name).alias("domain"), "seq", "id", "ts", "ingested_at", *flags)


def checked_events(dom: Domain) -> DataFrame:
    """Each distinct event, whole, with ``rules``: the sorted names of the capture rules it breaks, null if none."""
    broken = F.array_compact(F.array(*[F.when(flag, F.lit(rule)) for rule, flag in sorted(_rules().items())]))
    return versions(dom, fields=[]).select(*dom.events.columns, F.when(F.size(broken) > 0, broken).alias("rules"))


def broken_rules(flags: DataFrame) -> DataFrame:
    """One row per event and rule it breaks: ``domain, seq, id, ts, rule``."""
    rules = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return flags.select("domain", "seq", "id", "ts", F.explode(rules).alias("rule"))
