"""History of single payload fields, whatever fields there are.

Each top-level value holds until the record's next event that sets the field.  Its leaves
(plain values, arrays and empty objects at any depth) are compared with those of the value
before: a leaf that stays equal goes on, one that differs or is gone ends.  No schema is
needed, and the work grows with the values set, not with versions times fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statewright.operators.scan import Fill, Skew, hot_keys, ordered_scan, staged
from statewright.sources.open_schema import members, nodes


def top_values(events: DataFrame) -> DataFrame:
    """``domain, id, ts, name, value``: the non-null fields that events give their records, the last of each ``ts``.

    Only a record's first event counts with its ``data``; events order by ``ts``, then
    ``first_path``.
    """
    order = F.struct("ts", "first_path")
    firsts = events.groupBy("domain", "id").agg(F.min(order).alias("_first"))
    counts = events.join(firsts, ["domain", "id"]).where(~F.col("is_create") | (order == F.col("_first")))
    given = counts.select("domain", "id", "ts", "first_path", F.explode(members("payload")).alias("name", "value"))
    last = given.where(~F.is_variant_null("value")).groupBy("domain", "id", "ts", "name").agg(F.max_by("value", "first_path").alias("value"))
    return last.select("domain", "id", "ts", "name", "value")


def _sameness(value: Column) -> Column:
    """A text that is equal for equal values: numbers by their value, others by type and text."""
    t, number = F.schema_of_variant(value), F.try_variant_get(value, "$", "double")
    numeric = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric & (F.abs(number) < 2.0**53), number.cast("string")).otherwise(F.to_json(value))


def field_history(events: DataFrame, skew: Skew) -> DataFrame:
    """``domain, id, field, valid_from, valid_to, value_json``: each leaf and longest span in which it stays equal.

    ``events`` are distinct landed events; ``field`` is a JSON Pointer, ``valid_to`` null
    where the value still holds.  Of events that share a ``ts`` the last one's state counts.
    """
    top = staged(top_values(events).select(F.struct("domain", "id", "name").alias("_k"), "ts", "value"), skew, "field-values")
    hot = hot_keys(top.select("_k", "ts"), "_k", ["ts"], skew)
    lasting = ordered_scan(top, "_k", ["ts"], hot=hot, position="_no", neighbours=("ts",))
    whole = lasting.select("_k", "ts", "next_ts", "_no", F.lit("").alias("field"), F.lit("$").alias("place"), F.to_json(F.create_map("_k.name", "value")).alias("_v"))
    found = nodes(whole.select("_k", "ts", "next_ts", "_no", "field", "place", F.parse_json("_v").alias("value")))
    kind = F.schema_of_variant("value")
    leaves = found.where((kind != "VOID") & (~kind.startswith("OBJECT<") | (kind == "OBJECT<>")))
    leaves = leaves.select(
        F.struct("_k.domain", "_k.id", "field").alias("_leaf"), "ts", "next_ts", "_no", _sameness(F.col("value")).alias("_same"), F.to_json("value").alias("value_json")
    )
    leaves = staged(leaves, skew, "leaves")
    hot = hot_keys(leaves.select("_leaf", "ts"), "_leaf", ["ts"], skew)
    marked = ordered_scan(leaves.withColumnRenamed("next_ts", "until"), "_leaf", ["ts"], hot=hot, neighbours=("_no", "_same"))
    goes_on = (F.col("prev__no") == F.col("_no") - 1) & (F.col("prev__same") == F.col("_same"))
    starts = marked.select("_leaf", "ts", "until", "value_json", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("ts")).alias("_start"))
    spans = ordered_scan(staged(starts, skew, "leaf-starts"), "_leaf", ["ts"], [Fill("valid_from", F.col("_start"))], hot)
    return spans.groupBy("_leaf", "valid_from").agg(F.max_by(F.struct("until"), "ts").alias("_last"), F.min_by("value_json", "ts").alias("value_json")).select(
        "_leaf.*", "valid_from", F.col("_last.until").alias("valid_to"), "value_json"
    )
