"""What changed in the current state of records between two loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statewright.operators.state import ORDER, Domain


def state_delta(dom: Domain, since: Column, until: Column) -> DataFrame:
    """Records whose state differs between a load at ``since`` and one at ``until``.

    A load knows the events that arrived before it.  Both states come from one aggregate
    over the events the later load knows, so the history is read and shuffled once, and a
    busy record is reduced before the shuffle.  Returns ``id, changed_fields,
    old_state_json`` (null for records new to the later load) and ``new_state_json``.
    """
    order = F.struct(*ORDER)
    loads = {"old": F.col("ingested_at") < since, "new": F.col("ingested_at") < until}
    aggs = []
    for load, known in loads.items():
        aggs.append(F.count(F.when(known, 1)).alias(f"{load}_events"))
        for f in dom.fields:
            if f.in_data:
                aggs.append(F.min_by(f.data_col, F.when(known, order)).alias(f"{load}_data_{f.name}"))
            if f.in_set:
                aggs.append(F.max_by(f.set_col, F.when(known & f.set_col.isNotNull(), order)).alias(f"{load}_set_{f.name}"))
    states = dom.events.where(loads["new"]).groupBy("id").agg(*aggs)
    value = lambda load, f: F.coalesce(*(F.col(f"{load}_{p}_{f.name}") for p, there in (("set", f.in_set), ("data", f.in_data)) if there))
    states = states.select("id", "old_events", *(value(load, f).alias(f"{load}_{f.name}") for load in loads for f in dom.fields))
    differs = [F.when(~F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}")), F.lit(n)) for n in sorted(dom.field_names)]
    changed = F.array_compact(F.array(*differs))
    return states.withColumn("changed_fields", changed).where((F.size("changed_fields") > 0) | (F.col("old_events") == 0)).select(
        "id", "changed_fields", F.when(F.col("old_events") > 0, dom.state_json("old_")).alias("old_state_json"), dom.state_json("new_").alias("new_state_json")
    )
