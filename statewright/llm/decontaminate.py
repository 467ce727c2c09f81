"""Find passages of test items in training documents with a positional inverted index.

The index is split by document: every task indexes the words of the documents it
reads (term, then positions) and answers all test windows itself, so postings never
cross the network.  A window starts from the postings of its rarest term; the lists
of its other terms, shifted by their offset in the window, are intersected with it
one by one, rarest first.  Allowing each list to be ``slack`` words off gives
proximity matches.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statewright.llm.annotate import annotate
from statewright.llm.shared import read_array, work_folder, write_array
from statewright.llm.text import NOT_ALNUM, Words, text_bytes, words


class Windows(NamedTuple):
    """Distinct windows of one length over numbered terms, and the items that have each."""

    terms: np.ndarray  # windows x length
    items: np.ndarray
    item_bounds: np.ndarray


class Benchmark(NamedTuple):
    """Test items ready to be looked up; ``vocabulary`` is sorted."""

    names: np.ndarray
    vocabulary: np.ndarray
    by_length: list[Windows]


def prepare(names: list[str | None], texts: list[str | None], window: int) -> Benchmark:
    """Cut items into windows of ``window`` words; a shorter item is one window, one without words has none."""
    labels = sorted({n for n in names if n is not None})
    number = {n: i for i, n in enumerate(labels)}
    data, at = text_bytes(pa.array(texts, pa.string()))
    found = words(data, at, NOT_ALNUM)
    vocabulary, ids = np.unique(found.hashes, return_inverse=True)
    groups: dict[int, dict[bytes, set[int]]] = {}
    for i, name in enumerate(names):
        own = ids[found.bounds[i] : found.bounds[i + 1]].astype(np.int32)
        if len(own):
            size = min(window, len(own))
            for k in range(len(own) - size + 1):
                groups.setdefault(size, {}).setdefault(own[k : k + size].tobytes(), set()).add(number.get(name, -1))
    by_length = []
    for size, seen in sorted(groups.items()):
        items = [sorted(x) for x in seen.values()]
        terms = np.frombuffer(b"".join(seen), np.int32).reshape(-1, size)
        by_length.append(Windows(terms, np.concatenate(items), np.concatenate([[0], np.cumsum([len(x) for x in items])])))
    return Benchmark(np.array(labels, object), vocabulary, by_length)


class Index:
    """Postings of the documents of one slice for the terms of a benchmark."""

    def __init__(self, found: Words, vocabulary: np.ndarray):
        self.bounds = found.bounds
        self.n = len(found.hashes)
        term = np.searchsorted(vocabulary, found.hashes)
        term[term == len(vocabulary)] = 0
        known = np.flatnonzero(vocabulary[term] == found.hashes) if len(vocabulary) else np.zeros(0, np.int64)
        order = np.argsort(term[known], kind="stable")
        self.positions = known[order]
        terms = term[known][order]
        self.first = np.searchsorted(terms, np.arange(len(vocabulary) + 1))
        self.keys = terms * (self.n + 1) + self.positions

    def find(self, terms: np.ndarray, slack: int, block: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows (by row of ``terms``) and the word position at which each occurrence starts."""
        size = terms.shape[1]
        lists = np.diff(self.first)[terms]
        rows = np.flatnonzero(lists.min(1) > 0)
        order = np.argsort(lists[rows], axis=1, kind="stable")
        shortest = lists[rows, order[:, 0]]
        done = 0
        while done < len(rows):  # long lists are taken in blocks, so memory stays bounded
            take = max(1, int(np.searchsorted(np.cumsum(shortest[done:]), block, "right")))
            which = np.arange(done, min(done + take, len(rows)))
            done += take
            n = shortest[which]
            row = np.repeat(which, n)
            rare = terms[rows[which], order[which, 0]]
            place = np.repeat(self.first[rare] - np.cumsum(n) + n, n) + np.arange(n.sum())
            start = self.positions[place] - order[row, 0]
            doc = np.searchsorted(self.bounds, self.positions[place], "right") - 1
            inside = (start >= self.bounds[doc]) & (start + size <= self.bounds[doc + 1])
            row, start, doc = row[inside], start[inside], doc[inside]
            for k in range(1, size):
                offset = order[row, k]
                low = np.maximum(start + offset - slack, self.bounds[doc])
                high = np.minimum(start + offset + slack, self.bounds[doc + 1] - 1)
                base = terms[rows[row], offset].astype(np.int64) * (self.n + 1)
                at = np.searchsorted(self.keys, base + low)
                hit = (at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] <= base + high)
                row, start, doc = row[hit], start[hit], doc[hit]
            yield rows[row], start


def _items_of(index: Index, group: Windows, row: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Distinct (document, item) pairs of some occurrences, as rows."""
    n = np.diff(group.item_bounds)[row]
    at = np.repeat(group.item_bounds[row] - np.cumsum(n) + n, n) + np.arange(n.sum())
    doc = np.repeat(np.searchsorted(index.bounds, start, "right") - 1, n)
    return np.unique(np.stack([doc, group.items[at]], 1), axis=0)


def _lists(pairs: list[tuple[np.ndarray, np.ndarray]], rows: int) -> pa.Array:
    """For each document the sorted distinct names of its items."""
    found: list[set[str]] = [set() for _ in range(rows)]
    for both, names in pairs:
        for doc, item in both[both[:, 1] >= 0].tolist():
            found[doc].add(names[item])
    return pa.array([sorted(x) for x in found], pa.list_(pa.string()))


def _spans(covered: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each document the ranges of its covered words."""
    begins, stops = covered.copy(), covered.copy()
    begins[1:] &= ~covered[:-1]
    stops[:-1] &= ~covered[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(covered))]
    begins[cuts], stops[cuts - 1] = covered[cuts], covered[cuts - 1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    own = np.searchsorted(begins, bounds)
    base = np.repeat(bounds[:-1], np.diff(own))
    spans = pa.StructArray.from_arrays([pa.array(begins - base), pa.array(stops - base)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(own, pa.int32()), spans)


@lru_cache(1)
def _load(path: str) -> Benchmark:
    return pickle.loads(read_array(path, np.uint8).tobytes())


def _match(column: pa.Array, blocks: list[str], slack: int) -> list[pa.Array]:
    data, at = text_bytes(column)
    found = words(data, at, NOT_ALNUM)
    steps = np.zeros(len(found.hashes) + 1, np.int64)
    exact, near = [], []
    for path in blocks:
        bench = _load(path)
        index = Index(found, bench.vocabulary)
        for group in bench.by_length:
            for row, start in index.find(group.terms, 0):
                np.add.at(steps, start, 1)
                np.add.at(steps, start + group.terms.shape[1], -1)
                exact.append((_items_of(index, group, row, start), bench.names))
            if slack:
                near += [(_items_of(index, group, *x), bench.names) for x in index.find(group.terms, slack)]
    covered = np.cumsum(steps[:-1]) > 0
    hits = np.concatenate([[0], np.cumsum(covered)])
    return [
        pa.array(np.diff(found.bounds)),
        pa.array(np.diff(hits[found.bounds])),
        _spans(covered, found.bounds),
        _lists(exact, len(column)),
        _lists(near, len(column)),
    ]


FOUND = (
    "n_words long, n_hit long, hit_spans array<struct<start:long,end:long>>, items array<string>, near_items array<string>"
)


def find_items(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slack: int = 0,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    keep: Sequence[str] | None = None,
    block_chars: int = 16 << 20,
) -> DataFrame:
    """``docs`` with the words that occur in any window of a benchmark item.

    Adds ``n_words``, ``n_hit`` (words inside exact matches), ``hit_spans`` (their
    ranges, in words), ``items`` (ids, as text, of items with an exact match) and
    ``near_items`` (ids whose window occurs with each word up to ``slack`` places off,
    exact matches included; empty when ``slack`` is 0).  Null and empty texts have no
    words.  Items without an id count as hits but are not listed.

    Test items are stored in blocks of about ``block_chars`` of text, and all blocks are
    looked up in every document, so neither the driver nor a task holds more than one.
    """
    folder = work_folder(docs.sparkSession, "benchmark")
    blocks, names, texts, size = [], [], [], 0

    def store() -> None:
        blocks.append(f"{folder}/{len(blocks)}")
        write_array(blocks[-1], np.frombuffer(pickle.dumps(prepare(names, texts, window)), np.uint8))

    for name, text in benchmark.select(F.col(item_column).cast("string"), F.col(item_text).cast("string")).toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text or "")
        if size >= block_chars:
            store()
            names, texts, size = [], [], 0
    if names:
        store()
    return annotate(docs, FOUND, lambda column: _match(column, blocks, slack), text_column, keep)
