"""Payloads whose fields are not known beforehand.

``nodes`` unfolds JSON values to any depth, naming each by its JSON Pointer (RFC 6901).
``schema_changes`` follows how the schema of each record type grows: every type a field is
seen with is kept once, with the file that first had it.  That table stays as small as the
schema, merges by taking minima, and is all that later runs need of the files read before.
``open_domain`` turns landed events into a change log with one VARIANT for each field ever
seen, so current states, histories and timelines work on it as on typed logs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statewright.operators.scan import Skew
from statewright.operators.state import Domain, domain_from_log
from statewright.session import materialize
from statewright.sources import landing
from statewright.sources.parts import read_parts, write_part
from statewright.spec import DomainSpec

_INTEGER = r"^-?[0-9]+$"


def members(value: str | Column) -> Column:
    """A JSON object as a map from field to VARIANT; null for other values."""
    return F.try_variant_get(F.col(value) if isinstance(value, str) else value, "$", "map<string,variant>")


def _step(name: Column) -> Column:
    return F.concat(F.lit("/"), F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")))


def nodes(rows: DataFrame) -> DataFrame:
    """All values inside the objects in column ``value``, with ``field`` (JSON Pointer) and ``place`` (JSON path).

    ``rows`` has ``field`` and ``place`` of the objects themselves; both are '' and '$' at
    the top.  Arrays are values as a whole.  Each level of nesting is one more step.
    """
    keep = [c for c in rows.columns if c not in ("field", "place", "value")]
    found, level = None, rows
    while True:
        level = level.select(*keep, F.col("field").alias("_f"), F.col("place").alias("_p"), F.explode(members("value")).alias("_name", "value"))
        # JSON paths have no escapes; a name with both a quote and a dot cannot be written.
        quoted = F.concat(F.lit("['"), "_name", F.lit("']"))
        place = F.concat("_p", F.when(F.col("_name").rlike(r"[.\[*?]"), quoted).otherwise(F.concat(F.lit("."), "_name")))
        level = level.select(*keep, F.concat("_f", _step(F.col("_name"))).alias("field"), place.alias("place"), "value")
        level = materialize(rows.sparkSession, level, "payload-level")
        found = level if found is None else found.unionByName(level)
        level = level.where(F.schema_of_variant("value").startswith("OBJECT<"))
        if level.isEmpty():
            return found


def json_type(value: Column, text: Column) -> Column:
    """Type of a JSON value: boolean, long, double, string, array or object; null for null.

    ``text`` is a number as it was written: with a fraction or exponent it is a double.
    """
    t = F.schema_of_variant(value)
    return (
        F.when(t == "VOID", F.lit(None))
        .when(t == "BOOLEAN", "boolean")
        .when(t == "STRING", "string")
        .when(t.startswith("ARRAY"), "array")
        .when(t.startswith("OBJECT"), "object")
        .when(F.coalesce(text.rlike(_INTEGER), t == "BIGINT"), "long")
        .otherwise("double")
    )


# -- schema ---------------------------------------------------------------------------------


def first_types(parsed: DataFrame) -> DataFrame:
    """``domain, field, type, landed_at, path``: the first file in which a field has a type."""
    top = parsed.where("valid").select(
        "domain", "landed_at", "path", "_text", F.lit("").alias("field"), F.concat(F.lit("$."), "section").alias("place"), F.col("payload").alias("value")
    )
    kind = json_type(F.col("value"), F.expr("get_json_object(_text, place)")).alias("type")
    seen = nodes(top).select("domain", "field", kind, F.struct("landed_at", "path").alias("_at")).where("type is not null")
    return seen.groupBy("domain", "field", "type").agg(F.min("_at").alias("_at")).select("domain", "field", "type", "_at.*")


def add_files(spark: SparkSession, files: DataFrame, store: str, batch: int) -> None:
    """Add files to a stored schema; those that earlier batches read are not parsed again."""
    earlier = read_parts(spark, f"{store}/files", before=batch)
    new = files if earlier is None else files.join(earlier.select("path"), "path", "left_anti")
    write_part(first_types(landing.parse_files(new)), f"{store}/types", batch)
    write_part(new.select("path"), f"{store}/files", batch)


def schema_changes(types: DataFrame) -> DataFrame:
    """Each new field and each widened type: ``domain, field, new_type, old_type, path, landed_at``.

    ``types`` has rows of ``first_types``, from one run or several.  ``long`` and ``double``
    widen to ``double``, any other two types to ``string``.
    """
    first = types.groupBy("domain", "field", "type").agg(F.min(F.struct("landed_at", "path")).alias("_at"))
    order = Window.partitionBy("domain", "field").orderBy("_at")
    so_far = F.collect_set("type").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbers = F.size(F.array_except(so_far, F.array(F.lit("long"), F.lit("double")))) == 0
    merged = F.when(F.size(so_far) == 1, F.col("type")).when(numbers, "double").otherwise("string")
    steps = first.select("domain", "field", "_at", merged.alias("new_type")).withColumn("old_type", F.lag("new_type").over(order))
    return steps.where("old_type is null or old_type <> new_type").select("domain", "field", "new_type", "old_type", "_at.path", "_at.landed_at")


def top_fields(types: DataFrame) -> dict[str, dict[str, str]]:
    """Of each record type the top-level fields with their merged types; as large as the schema."""
    last = schema_changes(types).groupBy("domain", "field").agg(F.max_by("new_type", F.struct("landed_at", "path")).alias("type"))
    out: dict[str, dict[str, str]] = {}
    for r in last.where("instr(substr(field, 2), '/') = 0").orderBy("domain", "field").collect():
        out.setdefault(r["domain"], {})[r["field"][1:].replace("~1", "/").replace("~0", "~")] = r["type"]
    return out


# -- change logs ----------------------------------------------------------------------------


@dataclass
class OpenDomain:
    """Landed events of one record type as a change log, and its payload fields with their types."""

    log: Domain
    types: dict[str, str]

    def json(self, column: Callable[[str], Column]) -> Column:
        """A state as a JSON object, given the column of each field; unset fields are left out."""
        if not self.types:
            return F.lit("{}")
        values = F.map_from_arrays(F.array(*map(F.lit, self.types)), F.array(*(column(f"v{i}") for i in range(len(self.types)))))
        return F.to_json(F.map_filter(values, lambda _, v: v.isNotNull()))

    def typed(self, payload: str) -> list[Column]:
        """One column for each field of ``data`` or ``set``: plain values in their own types, others as JSON."""
        out, used = [], set()
        for i, (name, kind) in enumerate(self.types.items()):
            value, label = F.col(f"{payload}.v{i}"), f"{payload}_{name}"
            while label.lower() in used:  # fields that differ in upper and lower case only
                label += "_"
            used.add(label.lower())
            text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")).otherwise(F.to_json(value))
            out.append((F.try_variant_get(value, "$", kind) if kind in ("boolean", "long", "double") else text).alias(label))
        return out


def open_domain(spec: DomainSpec, events: DataFrame, types: dict[str, str], skew: Skew) -> OpenDomain:
    """Wrap distinct landed events (``landing.distinct_events``) of one record type as a change log.

    A record's events order by ``ts``, then by the smallest path among equal events, which
    stands in for ``seq``.  Payload fields are called ``v0``, ``v1``, ... in the log; link
    keys have text columns under their own names besides.  JSON nulls count as unset.
    """
    value = lambda name: F.try_element_at("_m", F.lit(name))
    fields = [F.when(~F.is_variant_null(value(name)), value(name)).alias(f"v{i}") for i, name in enumerate(types)]
    links = [F.try_variant_get(F.when(~F.is_variant_null(value(k)), value(k)), "$", "string").alias(k) for k in spec.link_keys]
    payload = F.struct(*fields, *links)
    log = events.where(F.col("domain") == spec.domain).withColumn("_m", members("payload")).select(
        "id", "op", "ts", F.when(F.col("is_create"), payload).alias("data"), F.when(~F.col("is_create"), payload).alias("set"),
        F.col("first_path").alias("seq"), F.col("landed_at").alias("ingested_at"),
    )
    return OpenDomain(domain_from_log(spec, log, skew), types)
