"""Landed JSON change files: validation, parsing, de-duplication and state.

Each landed file holds one pretty-printed change event.  A file is valid when
its text, without a leading byte-order mark and surrounding white space, is
one JSON object with ``id`` a non-empty string, ``ts`` an integer, ``op`` a
string and exactly one of ``data`` or ``set`` an object; other top-level
fields are ignored.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps JSON types and sorts object keys.  VARIANT normalises numbers (``1.0``
becomes ``1``), so whether a number was written as an integer is read from
the raw text with ``get_json_object``, which keeps the fraction or exponent.
All of this runs as built-in expressions, file by file, with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.session import exists

# Reasons a landed file is not a valid change event, in the order they are checked.
REASONS = ("empty", "not_json", "not_object", "bad_id", "bad_ts", "bad_op", "bad_payload")

_INTEGER_TEXT = r"^-?[0-9]+$"


def _clean(body: Column) -> Column:
    """Drop a leading byte-order mark and surrounding JSON white space."""
    return F.regexp_replace(F.regexp_replace(body, "^﻿", ""), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_type(v).startswith("OBJECT"), F.lit(False))


def _is_one_value(text: Column) -> Column:
    """Whether a text that starts with a JSON value ends with it too.

    The parser stops after the first value; what follows shows as an error once the text
    stands inside a list and inside an object (either alone misses its own closing bracket).
    """
    return (
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    )


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def read_folder(spark: SparkSession, folder: str, domains: list[str]) -> DataFrame:
    """``path, domain, body, landed_at`` of all files below ``<folder>/<domain>``, each read as one text.

    Record types without a folder have no files.  Spark's readers pass over files without a
    single byte, so those do not show up here.  They also give a task no more than some dozens
    of files, however small; a few tasks for each core take them all, so that tables written
    from here do not fall into as many pieces.
    """
    tasks = 8 * spark.sparkContext.defaultParallelism
    out = spark.createDataFrame([], "path string, domain string, body string, landed_at timestamp")
    for domain in domains:
        path = f"{folder.rstrip('/')}/{domain}"
        if exists(spark, path):
            files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
            at = F.col("_metadata.file_path").alias("path"), F.lit(domain).alias("domain")
            out = out.union(files.select(*at, F.col("value").alias("body"), F.col("_metadata.file_modification_time").alias("landed_at")).coalesce(tasks))
    return out


def parse_files(files: DataFrame) -> DataFrame:
    """One row per landed file with its envelope and validity.

    Input: ``path, domain, body, landed_at``.  Adds ``reason`` (first failed
    check, null when valid), ``valid``, ``id, op, ts, is_create``,
    ``payload`` (VARIANT object), ``payload_json`` (sorted keys) and
    ``section`` ('data' or 'set'); envelope columns are null for invalid files.
    """
    clean = _clean(F.col("body"))
    x = files.select("*", clean.alias("_text")).withColumn("_v", F.try_parse_json("_text"))
    v = F.col("_v")

    def get(path: str) -> Column:
        return F.try_variant_get(v, path, "variant")

    id_t, ts_t, op_t = _type(get("$.id")), _type(get("$.ts")), _type(get("$.op"))
    data_obj, set_obj = _is_object(get("$.data")), _is_object(get("$.set"))
    ts_text = F.get_json_object("_text", "$.ts")
    ts_val = F.try_variant_get(v, "$.ts", "long")
    reason = (
        F.when(F.col("_text") == "", "empty")
        .when(v.isNull() | ~_is_one_value(F.col("_text")), "not_json")
        .when(~_is_object(v), "not_object")
        .when(~(F.coalesce(id_t == "STRING", F.lit(False)) & (F.try_variant_get(v, "$.id", "string") != "")), "bad_id")
        .when(
            ~(F.coalesce(_is_number(ts_t), F.lit(False)) & ts_text.rlike(_INTEGER_TEXT) & ts_val.isNotNull()),
            "bad_ts",
        )
        .when(~F.coalesce(op_t == "STRING", F.lit(False)), "bad_op")
        .when(data_obj == set_obj, "bad_payload")
    )
    x = x.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    ok = F.col("valid")
    payload = F.when(data_obj, get("$.data")).otherwise(get("$.set"))
    return x.select(
        "path",
        "domain",
        "landed_at",
        "body",
        "_text",
        "reason",
        "valid",
        F.when(ok, F.try_variant_get(v, "$.id", "string")).alias("id"),
        F.when(ok, F.try_variant_get(v, "$.op", "string")).alias("op"),
        F.when(ok, ts_val).alias("ts"),
        F.when(ok, data_obj).alias("is_create"),
        F.when(ok, F.when(data_obj, "data").otherwise("set")).alias("section"),
        F.when(ok, payload).alias("payload"),
        F.when(ok, F.to_json(payload)).alias("payload_json"),
    )


def distinct_events(parsed: DataFrame) -> DataFrame:
    """Valid files with equal domain, id, op, ts and payload as one event.

    Keeps the earliest landing (ties by path) for ``path`` and ``landed_at``;
    ``first_path`` is the smallest path of all landings.
    Re-landed copies fold into one group per event, so a hot group stays a
    partial aggregate.
    """
    first = F.min(F.struct("landed_at", "path", "is_create", "section")).alias("_f")
    return (
        parsed.where("valid")
        .groupBy("domain", "id", "op", "ts", "payload_json")
        .agg(first, F.first("payload").alias("payload"), F.min("path").alias("first_path"))
        .select(
            "domain", "id", "op", "ts", F.col("_f.is_create").alias("is_create"), F.col("_f.section").alias("section"),
            "payload", "payload_json", F.col("_f.path").alias("path"), F.col("_f.landed_at").alias("landed_at"), "first_path",
        )
    )


def _by_key(a: Column, b: Column) -> Column:
    return F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)


def payload_fields(parsed: DataFrame) -> DataFrame:
    """Valid files exploded to one row per top-level payload field with its JSON type.

    Types: string, integer, fraction, boolean, object, array, null.
    """
    m = F.try_variant_get(F.col("payload"), "$", "map<string,variant>")
    rows = parsed.where("valid").select("domain", "section", "_text", F.explode(m).alias("field", "value"))
    t = _type(F.col("value"))
    raw = F.expr("get_json_object(_text, concat('$.', section, '[\\'', field, '\\']'))")
    json_type = (
        F.when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(raw.rlike(_INTEGER_TEXT), "integer")
        .otherwise("fraction")
    )
    return rows.select("domain", "section", "field", json_type.alias("json_type"))


def current_state(events: DataFrame) -> DataFrame:
    """Current state per record of distinct landed events.

    Records order their events by ``ts`` then ``path``.  The first event's
    ``data`` (if it is a create) is the base; every ``set`` then replaces
    whole top-level values, objects included; JSON nulls in a patch change
    nothing.  Returns ``domain, id, last_ts, state_json`` with keys ascending.
    """
    order = F.struct("ts", "path")
    firsts = events.groupBy("domain", "id").agg(F.min(order).alias("_first"), F.max("ts").alias("last_ts"))
    e = events.join(firsts, ["domain", "id"])
    base_or_patch = (F.col("section") == "set") | (order == F.col("_first"))
    m = F.try_variant_get(F.col("payload"), "$", "map<string,variant>")
    fields = (
        e.where(base_or_patch)
        .select("domain", "id", "last_ts", "ts", "path", F.explode(m).alias("field", "value"))
        .where(~F.is_variant_null("value"))
    )
    latest = fields.groupBy("domain", "id", "field").agg(
        F.max_by("value", F.struct("ts", "path")).alias("value"), F.first("last_ts").alias("last_ts")
    )
    entries = F.array_sort(F.collect_list(F.struct(F.col("field").alias("key"), "value")), _by_key)
    state = latest.groupBy("domain", "id").agg(F.max("last_ts").alias("last_ts"), entries.alias("_e"))
    all_ids = firsts.select("domain", "id", "last_ts")
    return all_ids.join(state.drop("last_ts"), ["domain", "id"], "left").select(
        "domain",
        "id",
        "last_ts",
        F.coalesce(F.to_json(F.map_from_entries("_e")), F.lit("{}")).alias("state_json"),
    )
