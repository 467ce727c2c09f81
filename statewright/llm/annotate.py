"""Add columns computed from a text column, one slice of rows at a time, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statewright.llm.text import SLICE_BYTES, slices


def annotate(
    docs: DataFrame,
    columns: str,
    compute: Callable[..., Sequence[pa.Array]],
    text_column: str = "text",
    keep: Sequence[str] | None = None,
    also: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``docs`` with the columns that ``compute`` returns for each slice of texts.

    ``columns`` declares the new columns; an existing column of the same name is
    replaced.  ``keep`` names the columns of ``docs`` to return, all by default;
    ``also`` names columns that ``compute`` gets besides the texts.
    """
    added = T.StructType.fromDDL(columns)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in added.names]
    others = [F.col(f"`{c}`").alias(f"input {i}") for i, c in enumerate(also)]
    text = F.col(f"`{text_column}`").cast("string").alias("text of row")
    source = docs.select(*(F.col(f"`{c}`") for c in kept), *others, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1, slice_bytes):
                new = compute(part.columns[-1], *part.columns[len(kept) : -1])
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *new], [*kept, *added.names])

    return source.mapInArrow(run, T.StructType([*source.schema.fields[: len(kept)], *added.fields]))
