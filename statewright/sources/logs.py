"""Change-log sources.

Logs are tables (Parquet by default) with the envelope ``id, op, ts, data,
set`` plus the capture columns ``seq`` (one per captured event) and
``ingested_at`` (arrival of this copy).  A directory of JSON event files can
be read with ``read_json_log``; landed files held as text rows are parsed by
``statewright.sources.landing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.session import LOG_SETTINGS, exists, prepare
from statewright.spec import BANKING, DomainSpec


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, root: str, spec: DomainSpec) -> DataFrame:
    """Read the change log of one record type.

    Under ``root`` it is a Parquet table ``<log>.parquet``, a folder
    ``<log>.json`` with one event in each file, or JSON Lines in ``<log>.jsonl``.
    """
    prepare(spark, LOG_SETTINGS)
    base = f"{root.rstrip('/')}/{spec.log_table}"
    for ending in ("json", "jsonl"):
        if exists(spark, f"{base}.{ending}"):
            return read_json_log(spark, f"{base}.{ending}", multiline=ending == "json")
    return read_table(spark, root, spec.log_table)


def read_logs(spark: SparkSession, root: str, specs=BANKING) -> dict[str, DataFrame]:
    """Read the change logs of several record types, keyed by domain."""
    return {s.domain: read_log(spark, root, s) for s in specs}


def read_json_log(spark: SparkSession, path: str, schema=None, multiline: bool = True) -> DataFrame:
    """Read a directory of JSON change events (one object per file, or JSON Lines).

    When the events carry no ``seq``, a hash of the file path and the event
    stands in, so events of one record that share a ``ts`` still have a fixed
    order, and only equal events of one file count as copies; the
    file's modification time stands in for ``ingested_at``.  Missing payload
    columns are added as nulls, so a log with no updates still has ``set``.
    """
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    if "seq" not in df.columns:
        df = df.withColumn("seq", F.xxhash64(F.col("_metadata.file_path"), F.to_json(F.struct(*df.columns))))
    if "ingested_at" not in df.columns:
        df = df.withColumn("ingested_at", F.col("_metadata.file_modification_time"))
    for payload in ("data", "set"):
        if payload not in df.columns:
            df = df.withColumn(payload, F.lit(None).cast("struct<>"))
    return df
