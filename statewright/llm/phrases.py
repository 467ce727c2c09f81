"""Find word pairs and phrases that stand together more often than their parts would by chance.

Frequent phrases are mined as Toivonen does:

1. A sample of the texts proposes phrases: those it has often enough for them to be
   frequent in the whole, with a wide margin.
2. One pass over all texts counts exactly every proposed phrase and the border around the
   proposals: phrases that were not proposed while both their shorter parts were.
3. If a phrase of the border turns out frequent, longer phrases around it may have been
   missed, so a further pass counts the phrases that it admits, until a pass adds nothing.

The result is exact whatever the sample holds; a poor sample only costs passes.  Phrases
are known by 64-bit hashes, and their counts lie in sorted arrays that tasks map into
memory.  A last pass rates the frequent phrases where they stand, and each task sends on
the best of each language only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statewright.llm.shards import BLOCKS, HELD_KEYS, blocks, cuts, mapped, shard_count
from statewright.llm.shared import work_folder, write_array
from statewright.llm.text import distinct_counts, mix, pair, slices, text_bytes, unpack, unpack_counts, words

LONGEST = 5
STOPS = b".,;:!?\n\x0b\x0c\r"
SHARD_BYTES = 16 << 20  # bytes of text for each shard of counts
_STOP = np.zeros(256, bool)
_STOP[np.frombuffer(STOPS, np.uint8)] = True


class Phrases(NamedTuple):
    """For each word of some texts the hashes of the phrases of 1 to 5 words that start there."""

    hashes: list[np.ndarray]  # 0 where the piece ends before the phrase does
    langs: np.ndarray  # hash of each word's language
    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray


def phrases(langs: pa.Array, texts: pa.Array) -> Phrases:
    data, bounds = text_bytes(texts)
    found = words(data, bounds, STOPS + b" \t")
    docs = np.repeat(np.arange(len(bounds) - 1), np.diff(found.bounds))
    names = {x: xxhash.xxh64_intdigest(x) for x in set(langs.to_pylist())}
    own = np.array([names[x] for x in langs.to_pylist()], np.uint64)[docs]
    piece = np.cumsum(_STOP[data])[found.starts] + docs if len(docs) else docs
    word = mix(found.hashes ^ own)
    out = [word]
    for k in range(1, LONGEST):
        longer = np.zeros(len(word), np.uint64)
        if len(word) > k:
            together = piece[k:] == piece[:-k]
            longer[:-k] = np.where(together, pair(out[-1][:-k], word[k:]), np.uint64(0))
        out.append(longer)
    return Phrases(out, own, found.starts, found.ends, docs)


class Table(NamedTuple):
    """Stored phrase hashes and counts: phrases of up to 4 words, and apart from them those of 5."""

    folder: str
    sizes: np.ndarray  # of the shards for up to 4 words, then of those for 5

    def counts(self, hashes: np.ndarray, long: bool = False) -> np.ndarray:
        """How often phrases occur, 0 for those that are not stored."""
        shards = len(self.sizes) // 2
        order = np.argsort(hashes)
        ordered, got = hashes[order], np.zeros(len(hashes), np.int64)
        at = cuts(ordered, shards)
        for s in np.flatnonzero((np.diff(at) > 0) & (self.sizes[shards * long :][:shards] > 0)):
            path = f"{self.folder}/{s + shards * long}"
            own, have = ordered[at[s] : at[s + 1]], mapped(f"{path}.keys", "<u8")
            i = np.minimum(np.searchsorted(have, own), len(have) - 1)
            got[at[s] : at[s + 1]] = np.where(have[i] == own, mapped(f"{path}.counts", "<i8")[i], 0)
        out = np.empty_like(got)
        out[order] = got
        return out


def _admitted(found: Phrases, table: Table, fresh: Table | None) -> list[np.ndarray]:
    """Where phrases of 2 to 5 words start whose both shorter parts are in ``table``, one of them in ``fresh`` if given."""
    size, out = len(found.starts), []
    use = np.arange(size)
    for k in range(LONGEST - 1):
        longer, shorter = found.hashes[k + 1], found.hashes[k]
        if fresh is None:
            have = np.zeros(size + 1, bool)
            have[use] = table.counts(shorter[use]) > 0
            use = np.flatnonzero(have[:-1] & have[1:] & (longer != 0))
            out.append(use)
            continue
        whole = np.flatnonzero(shorter)
        new = np.zeros(size + 1, bool)
        new[whole] = fresh.counts(shorter[whole]) > 0
        near = np.flatnonzero((new[:-1] | new[1:]) & (longer != 0))
        both = (table.counts(shorter[near]) > 0) & (table.counts(shorter[near + 1]) > 0)
        out.append(near[both])
    return out


def _count(texts: DataFrame, folder: str, shards: int, least: int, table: Table | None, fresh: Table | None, proposed: Table | None) -> tuple[Table, Table]:
    """Count phrases, and store those that occur ``least`` times with what ``table`` has if ``fresh`` is given.

    Without ``table`` every phrase counts, else every word and all phrases that it admits;
    with ``fresh`` only phrases that it is needed for.  The second table returned holds the
    stored phrases of up to 4 words that were not proposed.
    """

    def keys_of(part: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
        found = phrases(part.column(0), part.column(1))
        if table is None:
            return [h[h != 0] for h in found.hashes[:-1]], np.zeros(0, np.uint64)
        admitted = [h[at] for h, at in zip(found.hashes[1:], _admitted(found, table, fresh))]
        return [*([found.hashes[0], found.langs] if fresh is None else []), *admitted[:-1]], admitted[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, long, size = [], [], 0

        def send() -> Iterator[pa.RecordBatch]:
            for held, offset in ((short, 0), (long, shards)):
                if held:
                    out = blocks(*distinct_counts(np.concatenate(held)), shards)
                    yield out.set_column(0, "shard", pa.array(out.column(0).to_numpy() + offset, pa.int32()))
                held.clear()

        for batch in batches:
            for part in slices(batch, 1):
                a, b = keys_of(part)
                short += a
                long.append(b)
                size += sum(map(len, a)) + len(b)
                if size >= HELD_KEYS:
                    yield from send()
                    size = 0
        yield from send()

    def store(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        packed = [(unpack(k), unpack_counts(c)) for k, c in zip(rows.column("keys").to_pylist(), rows.column("counts").to_pylist()) if k]
        none = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        keys, counts = distinct_counts(*(np.concatenate(x) for x in zip(none, *packed)))
        keys, counts = keys[counts >= least], counts[counts >= least]
        old = lambda t: mapped(f"{t.folder}/{shard}.keys", "<u8") if t is not None and t.sizes[shard] else none[0]
        new = ~np.isin(keys, old(proposed)) if shard < shards else np.zeros(len(keys), bool)
        fresh_keys, fresh_counts = keys[new], counts[new]
        if fresh is not None and table.sizes[shard]:
            keys, counts = distinct_counts(
                np.concatenate([keys, old(table)]), np.concatenate([counts, mapped(f"{table.folder}/{shard}.counts", "<i8")])
            )
        for path, k, c in ((f"{folder}/{shard}", keys, counts), (f"{folder}/fresh/{shard}", fresh_keys, fresh_counts)):
            write_array(f"{path}.keys", k)
            write_array(f"{path}.counts", c.astype("<i8"))
        return pa.table({"shard": [shard], "n": [len(keys)], "new": [len(fresh_keys)]})

    every = texts.sparkSession.range(2 * shards).select(F.col("id").cast("int").alias("shard"), *(F.lit(b"").alias(c) for c in ("keys", "counts")))
    counted = texts.mapInArrow(run, BLOCKS).union(every)
    stored = counted.groupBy("shard").applyInArrow(store, "shard long, n long, new long").collect()
    sizes = np.zeros((2, 2 * shards), np.int64)
    for r in stored:
        sizes[:, r["shard"]] = r["n"], r["new"]
    return Table(folder, sizes[0]), Table(f"{folder}/fresh", sizes[1])


def frequent(texts: DataFrame, least: int, share: float) -> Table:
    """Store every phrase of ``lang, text`` rows that occurs ``least`` times, with its count."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, folder = max(shard_count(texts.sparkSession), size // SHARD_BYTES), work_folder(texts.sparkSession, "phrases")
    margin = max(2, int(least * share / 8))
    proposed, _ = _count(texts.sample(share, seed=42), f"{folder}/0", shards, margin, None, None, None)
    table, fresh = _count(texts, f"{folder}/1", shards, least, proposed, None, proposed)
    passes = 1
    while fresh.sizes.any():
        passes += 1
        table, fresh = _count(texts, f"{folder}/{passes}", shards, least, table, fresh, proposed)
    return table


class Best:
    """The best phrases of each language that a task has seen."""

    def __init__(self, limit: int):
        self.limit = limit
        self.held: dict[str, dict[str, tuple]] = {}
        self.cutoff: dict[str, int] = {}

    def add(self, lang: str, phrase: str, a: int, cuts: list[tuple[int, int]], n: int) -> None:
        own = self.held.setdefault(lang, {})
        if phrase in own:
            return
        score, _, left, right = min((1000 * a * n // (left * right), k, left, right) for k, (left, right) in enumerate(cuts))
        own[phrase] = (score, a, left, right, n)
        if len(own) >= 2 * self.limit:
            self.prune(lang)

    def prune(self, lang: str) -> None:
        first = sorted(self.held[lang].items(), key=lambda x: (-x[1][0], -x[1][1], x[0].encode()))[: self.limit]
        self.held[lang] = dict(first)
        if len(first) == self.limit:
            self.cutoff[lang] = first[-1][1][0]


def _rate(part: pa.RecordBatch, table: Table, best: Best) -> None:
    found = phrases(part.column(0), part.column(1))
    size = len(found.starts)
    counts = []
    for k, hashes in enumerate(found.hashes):
        own = np.zeros(size + LONGEST, np.int64)
        # A phrase can be frequent only where both its shorter parts are.
        use = np.arange(size) if k == 0 else np.flatnonzero((hashes != 0) & (counts[-1][:size] > 0) & (counts[-1][1 : size + 1] > 0))
        own[use] = table.counts(hashes[use], k == LONGEST - 1)
        counts.append(own)
    data, _ = text_bytes(part.column(1))
    langs = part.column(0).to_pylist()
    which, first = np.unique(found.docs, return_index=True)
    hashes = {langs[d]: found.langs[i] for d, i in zip(which, first)}
    totals = dict(zip(hashes, table.counts(np.array(list(hashes.values()), np.uint64)).tolist()))
    for k in range(2, LONGEST + 1):
        a = counts[k - 1]
        at = np.flatnonzero(a[:size] > 0)
        if k < LONGEST:
            longer = counts[k]
            at = at[(longer[at] != a[at]) & ((at == 0) | (longer[at - 1] != a[at]))]
        if len(at) == 0:
            continue
        at = at[np.unique(found.hashes[k - 1][at], return_index=True)[1]]
        parts = [(counts[j - 1][at], counts[k - j - 1][at + j]) for j in range(1, k)]
        names = [langs[d] for d in found.docs[at]]
        n = np.array([totals[x] for x in names], float)
        score = np.minimum.reduce([1000.0 * a[at] * n / (left.astype(float) * right) for left, right in parts])
        least = np.array([best.cutoff.get(x, 0) for x in names], float)
        for i in np.flatnonzero(score * (1 + 1e-9) + 1 >= least):
            w = slice(at[i], at[i] + k)
            phrase = " ".join(data[s:e].tobytes().decode() for s, e in zip(found.starts[w], found.ends[w]))
            best.add(names[i], _lower(phrase), int(a[at[i]]), [(int(x[i]), int(y[i])) for x, y in parts], totals[names[i]])


_LOWER = {c: c + 32 for c in range(65, 91)}


def _lower(text: str) -> str:
    return text.translate(_LOWER)


def collocations(
    docs: DataFrame, least: int = 100, top: int = 2000, share: float = 0.25, lang_column: str = "lang", text_column: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to 5 words between stops (``. , ; : ! ?`` and line ends) and occurs ``a``
    times, ``least`` at least.  Cut in two, its parts occur ``l`` and ``r`` times among all
    ``n`` words; ``score`` is 1000 a n / (l r), rounded down, at the cut where it is lowest.
    Phrases that only ever occur within one longer frequent phrase are left out.  Ties go to
    the more frequent phrase, then to the first in byte order.  Null languages count as
    ``und``, null texts as empty; empty tables give no rows.  ``share`` of the texts is
    sampled for proposals, which does not change the result.
    """
    lang, text = F.coalesce(F.col(f"`{lang_column}`").cast("string"), F.lit("und")), F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    texts = docs.select(lang.alias("lang"), text.alias("text"))
    table = frequent(texts, least, share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(top)
        for batch in batches:
            for part in slices(batch, 1):
                _rate(part, table, best)
        for lang in best.held:
            best.prune(lang)
            rows = [(lang, phrase, a, left, right, n, score) for phrase, (score, a, left, right, n) in best.held[lang].items()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "phrase", "a", "l", "r", "n", "score"])

    rated = texts.mapInArrow(run, "lang string, phrase string, a long, l long, r long, n long, score long").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return rated.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
