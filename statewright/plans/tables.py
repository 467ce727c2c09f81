"""Writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, out: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write one result table as Parquet under ``out/name``; returns its path."""
    path = f"{out.rstrip('/')}/{name}"
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
