"""Payload schemas and state rendering.

A log's ``data`` and ``set`` structs are inferred separately, so one field can
appear in only one of them or with two types (an integer in ``data``, a
fraction in ``set``).  ``state_fields`` unifies them into one typed state
schema; the render helpers turn a row of state columns into JSON text with
sorted keys or into a field-to-text map.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


@dataclass(frozen=True)
class Field:
    """One state field: its name, unified type and where it can be set."""

    name: str
    dtype: T.DataType
    in_data: bool
    in_set: bool

    @property
    def data_col(self) -> Column:
        return F.col(f"data.`{self.name}`").cast(self.dtype) if self.in_data else F.lit(None).cast(self.dtype)

    @property
    def set_col(self) -> Column:
        return F.col(f"set.`{self.name}`").cast(self.dtype) if self.in_set else F.lit(None).cast(self.dtype)


def _struct_fields(df: DataFrame, name: str) -> list[T.StructField]:
    if name not in df.columns:
        return []
    dt = df.schema[name].dataType
    return list(dt.fields) if isinstance(dt, T.StructType) else []


def _unify(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if isinstance(a, _NUMERIC) and isinstance(b, _NUMERIC):
        integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
        if isinstance(a, integral) and isinstance(b, integral):
            return T.LongType()
        return T.DoubleType()
    return T.StringType()


def state_fields(log: DataFrame) -> list[Field]:
    """The unified state schema of a log: ``data`` fields first, then set-only fields."""
    data = {f.name: f.dataType for f in _struct_fields(log, "data")}
    sets = {f.name: f.dataType for f in _struct_fields(log, "set")}
    out = []
    for name, dt in data.items():
        out.append(Field(name, _unify(dt, sets[name]) if name in sets else dt, True, name in sets))
    for name, dt in sets.items():
        if name not in data:
            out.append(Field(name, dt, False, True))
    return out


def sorted_json(cols: dict[str, Column]) -> Column:
    """JSON object text with keys in ascending order; null fields are left out."""
    names = sorted(cols)
    return F.to_json(F.struct(*[cols[n].alias(n) for n in names]), {"ignoreNullFields": "true"})


def struct_json(c: str | Column, names: list[str]) -> Column:
    """A payload struct as sorted JSON text, null when the struct is null."""
    col = F.col(c) if isinstance(c, str) else c
    if not names:
        return F.when(col.isNotNull(), F.lit("{}"))
    return F.when(col.isNotNull(), sorted_json({n: col.getField(n) for n in names}))


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A state value as text: strings as they are, numbers in Spark's canonical form."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return c.cast("string")


def text_map(cols: dict[str, tuple[Column, T.DataType]]) -> Column:
    """Field-to-text map of the non-null fields, keys in ascending order."""
    names = sorted(cols)
    if not names:
        return F.create_map().cast("map<string,string>")
    m = F.map_from_arrays(
        F.array(*[F.lit(n) for n in names]),
        F.array(*[value_text(cols[n][0], cols[n][1]) for n in names]),
    )
    return F.map_filter(m, lambda k, v: v.isNotNull())
