"""Remove passages that an earlier document already has, byte for byte.

A byte goes if a string of ``length`` bytes that covers it also starts in a document
with a smaller id.  Comparing all strings of a corpus would need its whole suffix order;
here only strings around shared anchors are ordered:

1. Anchors are the substrings with the smallest hash in some window of ``length`` bytes,
   so equal windows have equal anchors at equal places.  Their hashes are counted over all
   documents; only those in two documents or more go on.
2. The fragment around such an anchor holds every window the anchor can stand for.  Distinct
   fragments, each with its first document, are sorted column by column: from the last byte
   to the first, each round puts one more symbol in front of every fragment and keeps the
   order of the round before, as the construction of a multi-text Burrows-Wheeler transform
   does.  Fragments that then stand side by side and share ``length`` bytes have the same
   window, and the smallest document among them is the first to have it.
3. An anchor that very many texts have, such as one at the edge of a common line, has as
   many different fragments.  Its windows are dealt out by their own hashes instead, each
   with its first document, so no task gets a common anchor whole.
4. Every document looks its own fragments and windows up in the stored results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statewright.llm.annotate import annotate
from statewright.llm.shards import count_blocks, cuts, find, join_shards, shards_for, take
from statewright.llm.shared import work_folder, write_array
from statewright.llm.text import distinct_counts, mix, prefix_sums, slices, text_bytes, unpack, unpack_counts

ANCHOR = 20
HELD_FRAGMENTS = 400_000  # fragments that a task gathers before it sends them on
MANY = 1000  # texts from which on an anchor's windows are dealt out one by one
OUTSIDE = 0xFF  # never occurs in UTF-8, so fragments that reach over an edge match no text there


class Anchors(NamedTuple):
    """Where anchors start, their hashes, the hashes of the fragments around them, and their documents."""

    at: np.ndarray
    hashes: np.ndarray
    fragments: np.ndarray
    docs: np.ndarray


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> Anchors:
    """Anchors of every window of ``length`` bytes within a text."""
    width, n = length - ANCHOR + 1, len(data)
    none = np.zeros(0, np.int64)
    if n < length:
        return Anchors(none, none.astype(np.uint64), none.astype(np.uint64), none)
    sums, down = prefix_sums(data, False)
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: n - ANCHOR + 1])
    over = np.unique((bounds[1:-1, None] - np.arange(1, ANCHOR)).ravel())
    over = over[(over >= 0) & (over < len(hashes))]
    hashes[over] = np.iinfo(np.uint64).max
    least = _slide(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    at = at[hashes[at] != np.iinfo(np.uint64).max]
    docs = np.searchsorted(bounds, at, "right") - 1
    first, last = at - width + 1, at + length
    low, high = np.maximum(first, bounds[docs]), np.minimum(last, bounds[docs + 1])
    outside = (low - first) * 1000 + (last - high)
    fragments = mix(mix((sums[high] - sums[low]) * down[low]) + outside.astype(np.uint64))
    # The smallest hashes are all low; mixed again, they spread evenly over shards.
    return Anchors(at, mix(hashes[at]), fragments, docs)


def first_seen(fragments: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each fragment a bit for every window: whether a document before its own has the window too."""
    count, size = fragments.shape
    seen, order = np.zeros(count, np.int64), np.arange(count)
    for column in range(size - 1, -1, -1):
        order = order[np.argsort(fragments[order, column], kind="stable")]
        if column <= size - length:
            windows = np.ascontiguousarray(fragments[order, column : column + length])
            starts = np.flatnonzero(np.concatenate([[True], (windows[1:] != windows[:-1]).any(1)]))
            first = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.append(starts, count)))
            seen[order] |= (docs[order] > first).astype(np.int64) << column
    return seen


def _ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def _first_of_each(names: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the different names, each with its smallest id, in order of the names."""
    order = np.lexsort((ids, names))
    new = np.ones(len(order), bool)
    new[1:] = names[order[1:]] != names[order[:-1]]
    return order[new]


def windows(data: np.ndarray, bounds: np.ndarray, at: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, document and hash of each window of ``length`` bytes that has one of the anchors ``at``."""
    width = length - ANCHOR + 1
    starts = (at[:, None] - width + 1 + np.arange(width)).ravel()
    starts, first = np.unique(starts, return_index=True)
    docs = np.repeat(docs, width)[first]
    inside = (starts >= bounds[docs]) & (starts + length <= bounds[docs + 1])
    starts, docs = starts[inside], docs[inside]
    sums, down = prefix_sums(data, False)
    return starts, docs, mix((sums[starts + length] - sums[starts]) * down[starts])


class Repeats(NamedTuple):
    """Folders and file sizes of the stored fragments, common anchors and windows."""

    fragments: tuple[str, np.ndarray]
    many: tuple[str, np.ndarray]
    windows: tuple[str, np.ndarray]
    length: int


def index(docs: DataFrame, id_column: str, text_column: str, length: int) -> Repeats:
    """Find the first document of every string of ``length`` bytes that two documents have."""
    spark, width = docs.sparkSession, length - ANCHOR + 1
    shards, folder = shards_for(docs, text_column), work_folder(spark, "repeats")

    def once_per_text(column: pa.Array) -> np.ndarray:
        found = anchors(*text_bytes(column), length)
        order = np.lexsort((found.docs, found.hashes))
        h, d = found.hashes[order], found.docs[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
        return h[new]

    def store_shared(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack(x) for x in table.column("keys").to_pylist()])
        keys, n = distinct_counts(keys, np.concatenate([unpack_counts(x) for x in table.column("counts").to_pylist()]))
        some, many = keys[(n > 1) & (n < MANY)], keys[n >= MANY]
        write_array(f"{folder}/anchors/{key[0].as_py()}.keys", some)
        write_array(f"{folder}/many/{key[0].as_py()}.keys", many)
        return pa.table({"shard": [key[0].as_py()], "n": [len(some)], "many": [len(many)]})

    def sizes_of(rows: list, column: str, count: int = shards) -> np.ndarray:
        sizes = np.zeros(count, np.int64)
        for r in rows:
            sizes[r["shard"]] = r[column]
        return sizes

    blocks = count_blocks(docs.select(text_column), once_per_text, shards)
    counted = blocks.groupBy("shard").applyInArrow(store_shared, "shard long, n long, many long").collect()
    keys = {f"{folder}/anchors": (sizes_of(counted, "n"), {}), f"{folder}/many": (sizes_of(counted, "many"), {})}
    shared, many = join_shards(spark, keys).values()

    def fragments_of(part: pa.RecordBatch) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """Anchor, name, document and text of the fragments around shared anchors; hash and document of the windows around common ones."""
        data, bounds = text_bytes(part.column(1))
        found, ids = anchors(data, bounds, length), _ids(part.column(0))
        common = find(found.hashes, *many) >= 0
        _, docs, hashes = windows(data, bounds, found.at[common], found.docs[common], length)
        first = _first_of_each(hashes, ids[docs])
        use = np.flatnonzero(find(found.hashes, *shared) >= 0)
        order = use[_first_of_each(found.fragments[use], ids[found.docs[use]])]
        doc, place = found.docs[order], found.at[order, None] - width + 1 + np.arange(length + width - 1)
        inside = (place >= bounds[doc][:, None]) & (place < bounds[doc + 1][:, None])
        text = np.where(inside, data[np.clip(place, 0, len(data) - 1)], OUTSIDE).astype(np.uint8)
        return (found.hashes[order], found.fragments[order], ids[doc], text), (hashes[first], ids[docs[first]])

    def sent(by: np.ndarray, columns: list[np.ndarray], offset: int) -> pa.RecordBatch:
        """The first document's row of each name, dealt out by the hashes in ``by``."""
        order = _first_of_each(*columns[:2])
        order = order[np.argsort(by[order], kind="stable")]
        at = cuts(by[order], shards)
        full = np.flatnonzero(np.diff(at))
        rows = [order[at[s] : at[s + 1]] for s in full]
        return pa.RecordBatch.from_arrays(
            [pa.array(full + offset), *(pa.array([x[r].tobytes() for r in rows], pa.binary()) for x in columns)], ["shard", "names", "ids", "text"]
        )

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments, common = [], []

        def send() -> Iterator[pa.RecordBatch]:
            if fragments:
                by, *columns = (np.concatenate(x) for x in zip(*fragments))
                yield sent(by, columns, 0)
                names, ids = (np.concatenate(x) for x in zip(*common))
                yield sent(names, [names, ids, np.zeros((len(names), 0), np.uint8)], shards)

        size = 0
        for batch in batches:
            for part in slices(batch, 1):
                a, b = fragments_of(part)
                fragments.append(a)
                common.append(b)
                size += len(a[0]) + len(b[0]) // 4
                if size >= HELD_FRAGMENTS:
                    yield from send()
                    fragments, common, size = [], [], 0
        yield from send()

    def store_first(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        names, ids, text = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("names", "<u8"), ("ids", "<i8"), ("text", "u1")))
        order, shard = _first_of_each(names, ids), key[0].as_py()
        path = f"{folder}/windows/{shard - shards}" if shard >= shards else f"{folder}/fragments/{shard}"
        write_array(f"{path}.keys", names[order])
        write_array(f"{path}.ids", ids[order])
        if shard < shards:
            write_array(f"{path}.seen", first_seen(text.reshape(len(names), -1)[order], ids[order], length))
        return pa.table({"shard": [shard], "n": [len(order)]})

    pieces = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    rows = pieces.mapInArrow(collect, "shard long, names binary, ids binary, text binary").groupBy("shard")
    sizes = sizes_of(rows.applyInArrow(store_first, "shard long, n long").collect(), "n", 2 * shards)
    first = {f"{folder}/fragments": (sizes[:shards], {"ids": "<i8", "seen": "<i8"}), f"{folder}/windows": (sizes[shards:], {"ids": "<i8"})}
    fragments, common = join_shards(spark, first).values()
    return Repeats(fragments, many, common, length)


def _cut(texts: pa.Array, own: pa.Array, stored: Repeats, with_text: bool) -> list[pa.Array]:
    data, bounds = text_bytes(texts)
    length, width, ids = stored.length, stored.length - ANCHOR + 1, _ids(own)
    found = anchors(data, bounds, length)
    folder, sizes = stored.fragments
    place = find(found.fragments, folder, sizes, found.hashes)  # fragments are kept in the shard of their anchor
    use = np.flatnonzero(place >= 0)
    first = take(place[use], folder, "ids", "<i8", sizes)
    seen = take(place[use], folder, "seen", "<i8", sizes)
    seen[first < ids[found.docs[use]]] = (1 << width) - 1
    steps = np.zeros(len(data) + 1, np.int64)
    for k in range(width):
        begin = found.at[use] - width + 1 + k
        inside = (begin >= bounds[found.docs[use]]) & (begin + length <= bounds[found.docs[use] + 1])
        gone = np.unique(begin[inside & (seen >> k & 1 == 1)])
        steps[gone] += 1
        steps[gone + length] -= 1
    common = find(found.hashes, *stored.many) >= 0
    begin, docs, hashes = windows(data, bounds, found.at[common], found.docs[common], length)
    folder, sizes = stored.windows
    first = take(find(hashes, folder, sizes), folder, "ids", "<i8", sizes, np.iinfo(np.int64).max)
    gone = begin[first < ids[docs]]
    steps[gone] += 1
    steps[gone + length] -= 1
    removed = np.cumsum(steps[:-1]) > 0
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    cut = bounds[1:-1][bounds[1:-1] < len(data)]
    opens[cut] = removed[cut]
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
    left = [data[a:b][~removed[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    out = [
        pa.array(np.diff(bounds)),
        pa.array(total(removed)),
        pa.array(total(opens)),
        pa.array([hashlib.sha256(x).hexdigest() for x in left]),
    ]
    return [*out, pa.array([x.decode("utf-8", "ignore") for x in left], pa.string())] if with_text else out


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: list[str] | None = None,
    with_text: bool = True,
) -> DataFrame:
    """``docs`` with what is left of each text once passages of earlier documents are gone.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256``
    (of the remaining bytes) and, if asked for, ``kept_text``, without characters of which
    a part was removed.  Null texts count as empty.  Ids are whole numbers; rows without
    one come last, and rows that share one do not remove each other's passages.
    """
    stored = index(docs, id_column, text_column, length)
    columns = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_text string" * with_text
    return annotate(docs, columns, lambda text, own: _cut(text, own, stored, with_text), text_column, keep, also=[id_column])
