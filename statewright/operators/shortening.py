"""Shorter change logs with the same states: one create stands for a record's old events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statewright.operators.state import Domain, current_state


def shortened_log(dom: Domain, cutoff_ms: int) -> DataFrame:
    """The log with each record's events before ``cutoff_ms`` replaced by one create.

    The create has the time and ``seq`` of the last event it replaces, the state after that
    event as ``data``, and the arrival of the latest of them.  It may hold fields that only
    patches set until then, so ``data`` has every state field.  Later events keep their
    payloads.  Columns: ``id, op, ts, data, set, seq, ingested_at``.  The old events are
    aggregated before they are shuffled; the others do not move once copies are gone.
    """
    old = F.col("ts") < F.lit(cutoff_ms)
    columns = ["id", "op", "ts", "data", "set", "seq", "ingested_at"]
    image = lambda value: F.struct(*[value(f).alias(f.name) for f in dom.fields])
    patch = dom.events.schema["set"].dataType
    creates = current_state(dom, dom.events.where(old), also=[F.max("ingested_at").alias("ingested_at")]).select(
        "id", F.lit("c").alias("op"), F.col("last_ts").alias("ts"), image(lambda f: F.col(f.name)).alias("data"),
        F.lit(None).cast(patch).alias("set"), F.col("last_seq").alias("seq"), "ingested_at",
    )
    kept = dom.events.where(~old).withColumn("data", F.when(F.col("data").isNotNull(), image(lambda f: f.data_col)))
    return creates.select(*columns).unionByName(kept.select(*columns))


def changed_states(before: Domain, after: Domain) -> DataFrame:
    """Ids of records whose current state or last event differs between two logs, or that only one log has."""
    state = lambda dom, name: current_state(dom).select("id", F.struct("last_ts", "last_seq", *sorted(dom.field_names)).alias(name))
    return state(before, "_a").join(state(after, "_b"), "id", "full").where(~F.col("_a").eqNullSafe(F.col("_b"))).select("id")
