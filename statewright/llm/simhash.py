"""Near-duplicate texts by SimHash fingerprints, found through anchor points.

A fingerprint's bit is set if it is set in over half of the hashes of the text's
word shingles.  Two texts link if their fingerprints differ in few bits.

To find the links without comparing all pairs, anchors cover the space of
fingerprints: the codewords of two perfect binary Golay codes (23 bits, every word
within 3 bits of exactly one codeword) over the first 46 bits.  A fingerprint lives
at its own anchor and is also sent to each anchor that some fingerprint within the
threshold can live at (covering radius plus threshold, about 60 anchors for 2 bits).
So each link is found at the anchor of one end, exactly once, and none is lost.
At most 2,080 fingerprints lie within 2 bits of another, so links grow with the
distinct fingerprints, however large a group of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statewright.llm.text import LOWER, Words, slices, text_bytes, words, xxh64
from statewright.operators.components import connected_components
from statewright.session import materialize

SEED = 42
GOLAY_BITS, GOLAY_POLYNOMIAL = 23, 0b101011100011
UNSIGNED = np.uint64


def _normal(data: np.ndarray, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words with one space before each, and where each word starts and ends in it."""
    keep = np.zeros(len(data) + 1, np.int64)
    np.add.at(keep, found.starts, 1)
    np.add.at(keep, found.ends, -1)
    inside = np.cumsum(keep[:-1]).astype(bool)
    line = np.full(int(inside.sum()) + len(found.starts), 0x20, np.uint8)
    sizes = found.ends - found.starts
    ends = np.cumsum(sizes + 1)
    letters = np.ones(len(line), bool)
    letters[ends - sizes - 1] = False
    line[letters] = np.frombuffer(LOWER, np.uint8)[data[inside]]
    return line, ends - sizes, ends


def shingle_hashes(data: np.ndarray, found: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every word shingle, and each text's range of shingles (a short text is one shingle)."""
    sizes = np.diff(found.bounds)
    n = np.where(sizes > 0, np.maximum(sizes - shingle + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(n)])
    if bounds[-1] == 0:
        return np.zeros(0, UNSIGNED), bounds
    line, starts, ends = _normal(data, found)
    first = np.repeat(found.bounds[:-1], n) + np.arange(bounds[-1]) - np.repeat(bounds[:-1], n)
    last = np.minimum(first + shingle, np.repeat(found.bounds[1:], n)) - 1
    return xxh64(line, starts[first], ends[last], SEED), bounds


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text; texts without words have fingerprint 0."""
    data, at = text_bytes(column)
    hashes, bounds = shingle_hashes(data, words(data, at), shingle)
    out = np.zeros(len(column), UNSIGNED)
    full = np.flatnonzero(np.diff(bounds))
    if len(full) == 0:
        return out
    # Eight counters of a byte each sum up to 255 hashes at once.
    runs = -(-np.diff(bounds)[full] // 255)
    run_of = np.concatenate([[0], np.cumsum(runs)])
    run_starts = np.repeat(bounds[full], runs) + 255 * (np.arange(run_of[-1]) - np.repeat(run_of[:-1], runs))
    spread = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()
    ones = np.empty((len(full), 64), np.int64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    for k in range(8):
        sums = np.add.reduceat(spread[octets[:, k]], run_starts).view(np.uint8).reshape(-1, 8)
        ones[:, 8 * k : 8 * k + 8] = np.add.reduceat(sums, run_of[:-1], axis=0, dtype=np.int64)
    bits = 2 * ones > np.diff(bounds)[full][:, None]
    out[full] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return out


def _syndrome(word: int) -> int:
    for bit in range(GOLAY_BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY_POLYNOMIAL << (bit - 11)
    return word


@lru_cache(1)
def _steps(distance: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Syndromes of all words; for each number of flips and syndrome, the steps to the codewords that so many flips reach, but no fewer."""
    one = [_syndrome(1 << i) for i in range(GOLAY_BITS)]
    every = np.zeros(1, np.int16)
    for s in one:
        every = np.concatenate([every, every ^ s])
    flips = [[sum(1 << i for i in c) for c in combinations(range(GOLAY_BITS), n)] for n in range(max(3, distance) + 1)]
    leader = {int(every[e]): e for n in (3, 2, 1, 0) for e in flips[n]}
    rings: list[list[list[int]]] = [[] for _ in range(distance + 1)]
    for s in range(1 << 11):
        seen: set[int] = set()
        for n, ring in enumerate(rings):
            reached = {e ^ leader[s ^ int(every[e])] for e in flips[n]} - seen
            seen |= reached
            ring.append(sorted(reached))
    tables = []
    for ring in rings:
        size = np.array([len(x) for x in ring])
        table = np.array([x + [0] * (size.max() - len(x)) for x in ring], np.int64).reshape(len(ring), -1)
        tables.append((table, np.arange(table.shape[1]) < size[:, None]))
    return every, tables


def anchors(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``fps`` and anchors: of each fingerprint the own anchor and every other
    at which a fingerprint within ``distance`` bits may live."""
    syndromes, tables = _steps(distance)
    mask = UNSIGNED((1 << GOLAY_BITS) - 1)
    a, b = (fps & mask).astype(np.int64), (fps >> UNSIGNED(GOLAY_BITS) & mask).astype(np.int64)
    who, found = [], []
    for n in range(distance + 1):
        for m in range(distance + 1 - n):
            (step_a, real_a), (step_b, real_b) = tables[n], tables[m]
            sa, sb = syndromes[a], syndromes[b]
            real = real_a[sa][:, :, None] & real_b[sb][:, None, :]
            at = ((a[:, None] ^ step_a[sa]) << GOLAY_BITS)[:, :, None] | (b[:, None] ^ step_b[sb])[:, None, :]
            who.append(np.nonzero(real)[0])
            found.append(at[real])
    return np.concatenate(who), np.concatenate(found)


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``id`` and the text's ``fp`` (a signed long with the fingerprint's bits)."""
    kind = docs.schema[id_column].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                fps = fingerprints(part.column("text"), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(fps)], ["id", "fp"])

    schema = T.StructType([T.StructField("id", kind), T.StructField("fp", T.LongType())])
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(run, schema)


def links(fps: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints (column ``fp``) that differ in at most ``distance`` bits."""

    def sent(name: str, reach: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column(0).to_numpy()
                for k in range(0, len(own), 20_000):
                    part = own[k : k + 20_000]
                    who, at = anchors(part.view(UNSIGNED), reach)
                    yield pa.RecordBatch.from_arrays([pa.array(part[who]), pa.array(at)], [name, "anchor"])

        return fps.select("fp").mapInArrow(run, f"{name} long, anchor long")

    lives, visits = sent("a", 0), sent("b", distance)
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return lives.join(visits, "anchor").where((F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """``id_column``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    ``component_id`` is the smallest id reachable through links.  Null and empty
    texts have fingerprint zero and link like any other; repeated rows stay.
    """
    spark = docs.sparkSession
    prints = materialize(spark, with_fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    groups = materialize(spark, prints.groupBy("fp").agg(F.min("id").alias("least")), "groups")
    joined = connected_components(links(groups, distance)).toDF("fp", "root")
    # Each group of linked fingerprints takes the smallest id of its members.
    members = groups.join(joined, "fp").select("fp", "root", "least")
    smallest = members.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = members.join(smallest, "root").select("fp", "component_id")
    classes = groups.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(classes, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
