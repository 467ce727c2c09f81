"""Event-level projections: flattening and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statewright.functions.payload import struct_json
from statewright.functions.time import ts_second


def _payload_names(log: DataFrame, payload: str) -> list[str]:
    if payload not in log.columns:
        return []
    dt = log.schema[payload].dataType
    return [f.name for f in dt.fields] if isinstance(dt, T.StructType) else []


def flatten(log: DataFrame, keep: tuple[str, ...] = ("id", "op", "ts", "seq", "ingested_at")) -> DataFrame:
    """Envelope plus one column per payload field: ``data_<f>`` and ``set_<f>``.

    Each column keeps the field's own type; ``dt`` is ``ts`` cut to whole
    seconds.  Rows are neither removed nor reordered.
    """
    cols = [F.col(c) for c in keep if c in log.columns]
    cols.append(ts_second("ts").alias("dt"))
    for payload in ("data", "set"):
        for n in _payload_names(log, payload):
            cols.append(F.col(payload).getField(n).alias(f"{payload}_{n}"))
    return log.select(*cols)


def payload_json(log: DataFrame) -> tuple:
    """``data_json`` and ``set_json``: each payload as sorted JSON, null when absent."""
    return (
        struct_json("data", _payload_names(log, "data")).alias("data_json"),
        struct_json("set", _payload_names(log, "set")).alias("set_json"),
    )
