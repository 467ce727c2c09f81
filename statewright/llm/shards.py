"""Counts of 64-bit keys over all documents, merged in shards and stored as sorted arrays.

Tasks send sorted distinct keys in compressed blocks, so a frequent key costs one entry
per task and shards stay even.  Shards cut the key space into equal ranges; keys must be
hashes.

The number of shards grows with the texts, so that a task can hold one.  Lookups touch most
shards for every slice of text; neighbouring shards are therefore joined into a fixed number
of files before tables are looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statewright.llm.shared import read_array, write_array
from statewright.llm.text import distinct_counts, pack, pack_counts, slices

BLOCKS = "shard int, keys binary, counts binary"
HELD_KEYS = 6_000_000
SHARD_BYTES = 4 << 20  # of text, for each shard of what is kept of it
SHARD_BITS = 24  # a key's shard follows from its highest bits
FILES = 64  # of each column of a table that is looked up


def shard_count(spark: SparkSession) -> int:
    """Two shards for each shuffle partition, so that partitions are fairly even."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def shards_for(docs: DataFrame, text_column: str) -> int:
    """As many shards as keep those of a corpus at one size: one for each ``SHARD_BYTES`` of text, two a partition at least.

    More than ``FILES`` are a multiple of it, as ``join_shards`` needs.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text_column}`").cast("string")))).first()[0] or 0
    shards = max(shard_count(docs.sparkSession), size // SHARD_BYTES)
    return shards if shards <= FILES else -(-shards // FILES) * FILES


def cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range begins in sorted keys, and the end of the last."""
    own = (keys >> np.uint64(64 - SHARD_BITS)) * np.uint64(shards) >> np.uint64(SHARD_BITS)
    return np.searchsorted(own, np.arange(shards + 1, dtype=np.uint64))


def blocks(keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row for each shard that has some of the sorted keys."""
    at = cuts(keys, shards)
    full = np.flatnonzero(np.diff(at))
    parts = [slice(at[s], at[s + 1]) for s in full]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(full, pa.int32()),
            pa.array([pack(keys[p]) for p in parts], pa.binary()),
            pa.array([pack_counts(counts[p]) for p in parts], pa.binary()),
        ],
        ["shard", "keys", "counts"],
    )


def count_blocks(texts: DataFrame, keys_of: Callable[[pa.Array], np.ndarray], shards: int) -> DataFrame:
    """Blocks of the keys that ``keys_of`` returns for slices of a single text column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, 0):
                held.append(keys_of(part.column(0)))
                size += len(held[-1])
                if size >= HELD_KEYS:
                    yield blocks(*distinct_counts(np.concatenate(held)), shards)
                    held, size = [], 0
        if size:
            yield blocks(*distinct_counts(np.concatenate(held)), shards)

    return texts.select(F.col(texts.columns[0]).cast("string")).mapInArrow(run, BLOCKS)


def join_shards(spark: SparkSession, tables: dict[str, tuple[np.ndarray, dict[str, str]]]) -> dict[str, tuple[str, np.ndarray]]:
    """Join neighbouring shards of stored tables, so that each has at most ``FILES`` files a column.

    ``tables`` gives for each folder the sizes of its shards and the types of the columns beside
    the keys.  Returns for each the folder to look up instead, and the sizes of its files.
    """
    files, out = FILES, {folder: (folder, sizes) for folder, (sizes, _) in tables.items()}
    large = {folder: sizes.reshape(files, -1) for folder, (sizes, _) in tables.items() if len(sizes) > files}
    if not large:
        return out

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column(0).to_pylist():
                folder, file = list(large)[number // files], number % files
                sizes = large[folder][file]
                shards = np.flatnonzero(sizes) + file * len(sizes)
                whole = lambda column, dtype: np.concatenate([np.zeros(0, dtype), *(read_array(f"{folder}/{s}.{column}", np.dtype(dtype)) for s in shards)])
                keys = whole("keys", "<u8")
                order = np.argsort(keys, kind="stable")
                write_array(f"{folder}-joined/{file}.keys", keys[order])
                for column, dtype in tables[folder][1].items():
                    write_array(f"{folder}-joined/{file}.{column}", whole(column, dtype)[order])
            yield batch

    tasks = files * len(large)
    spark.range(0, tasks, 1, tasks).mapInArrow(join, "id long").count()
    return out | {folder: (f"{folder}-joined", sizes.sum(1)) for folder, sizes in large.items()}


@lru_cache(4096)
def mapped(path: str, dtype: str) -> np.ndarray:
    return read_array(path, np.dtype(dtype))


def find(keys: np.ndarray, folder: str, sizes: np.ndarray, by: np.ndarray | None = None) -> np.ndarray:
    """Position of each key in the stored table as a whole, -1 for those it lacks.

    The table's shards are ``{folder}/{shard}.keys`` with ``sizes`` entries each.  A key's
    shard follows from its hash in ``by``, if given, else from the key itself.
    """
    by = keys if by is None else by
    order = np.argsort(by)
    ordered = keys[order]
    at, base = cuts(by[order], len(sizes)), np.concatenate([[0], np.cumsum(sizes)])
    place = np.full(len(keys), -1, np.int64)
    for s in np.flatnonzero((np.diff(at) > 0) & (sizes > 0)):
        own, have = ordered[at[s] : at[s + 1]], mapped(f"{folder}/{s}.keys", "<u8")
        i = np.minimum(np.searchsorted(have, own), len(have) - 1)
        place[at[s] : at[s + 1]] = np.where(have[i] == own, base[s] + i, -1)
    out = np.empty(len(keys), np.int64)
    out[order] = place
    return out


def take(places: np.ndarray, folder: str, kind: str, dtype: str, sizes: np.ndarray, missing: float = 0) -> np.ndarray:
    """Values stored beside the keys at ``places``; ``missing`` where the place is -1."""
    base = np.concatenate([[0], np.cumsum(sizes)])
    order = np.argsort(places)
    ordered = places[order]
    at = np.searchsorted(ordered, base)
    got = np.full(len(places), missing, np.dtype(dtype))
    for s in np.flatnonzero(np.diff(at)):
        got[at[s] : at[s + 1]] = mapped(f"{folder}/{s}.{kind}", dtype)[ordered[at[s] : at[s + 1]] - base[s]]
    out = np.empty_like(got)
    out[order] = got
    return out
