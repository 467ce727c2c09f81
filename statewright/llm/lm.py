"""Score texts with a word trigram model: interpolated modified Kneser-Ney smoothing.

Counting runs in Spark over all training texts.  Words are numbered by their place in
the sorted table of word hashes, bigrams are hashes of two numbers; both tables are
stored as sorted arrays in the folder all machines share, and scoring tasks map them
into memory.  Nothing of the model passes through the driver but a few totals.

Most trigrams occur once and say little, so only those that occur twice or more are kept;
the others leave their mass to the lower orders.  A trigram can only occur twice if both
of its bigrams do, so bigram counts tell which ones need counting at all.  They lie in
the shard of their first two words, beside what that context needs for smoothing.

Words outside the training texts share one class, which takes the mass that discounting
frees in the lowest order, so probabilities over the known words and this class add up
to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statewright.llm.annotate import annotate
from statewright.llm.shards import HELD_KEYS, blocks, count_blocks, cuts, find, shard_count, take
from statewright.llm.shared import work_folder, write_array
from statewright.llm.text import distinct_counts, mix, pack, pack_counts, pair, slices, text_bytes, unpack, unpack_counts, words
from statewright.session import materialize

END = np.uint64(0x5851F42D4C957F2D)
_UNMIX = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end, and each text's range of tokens."""
    data, at = text_bytes(column)
    found = words(data, at)
    bounds = found.bounds + np.arange(len(found.bounds))
    out = np.empty(bounds[-1], np.uint64)
    is_end = np.zeros(len(out), bool)
    is_end[bounds[1:] - 1] = True
    out[is_end], out[~is_end] = END, found.hashes
    return out, bounds


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> np.uint64(29)) ^ (x >> np.uint64(58))
    x = x * _UNMIX
    return x ^ (x >> np.uint64(32))


def before(numbers: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """The token before each one; a text's first follows an end."""
    out = np.empty_like(numbers)
    out[1:] = numbers[:-1]
    out[bounds[:-1]] = end
    return out


def pair_keys(numbers: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """Keys of the bigrams that end at each word; 0 where a word is unknown."""
    keys = mix(previous.astype(np.uint64) << np.uint64(32) | numbers.astype(np.uint64))
    return np.where((numbers >= 0) & (previous >= 0), keys, np.uint64(0))


def distinct_triples(contexts: np.ndarray, last: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct trigrams in order of their context, the key of their first two words, with the sums of their counts."""
    order = np.lexsort((last, contexts))
    contexts, last, counts = contexts[order], last[order], counts[order]
    if len(order) == 0:
        return contexts, last, counts
    new = np.flatnonzero(np.concatenate([[True], (contexts[1:] != contexts[:-1]) | (last[1:] != last[:-1])]))
    return contexts[new], last[new], np.add.reduceat(counts, new)


def discounts(n: list[int]) -> np.ndarray:
    """Discounts for counts 0, 1, 2, and 3 or more, from how many n-grams occur once to four times."""
    n1, n2, n3, n4 = (float(x) for x in n)
    if min(n1, n2, n3) == 0:  # too few counts to estimate from
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    d = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(d, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


@dataclass
class Model:
    """Where a model's tables are, and its totals."""

    folder: str
    word_sizes: np.ndarray
    pair_sizes: np.ndarray
    total: int
    distinct: int
    end: int
    discounts: np.ndarray
    low_discounts: np.ndarray
    unseen: float
    context_sizes: np.ndarray
    triple_sizes: np.ndarray
    triple_discounts: np.ndarray


def _merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([unpack(x) for x in table.column("keys").to_pylist()])
    counts = np.concatenate([unpack_counts(x) for x in table.column("counts").to_pylist()])
    return distinct_counts(keys, counts)


def _sizes(rows: list, shards: int) -> np.ndarray:
    sizes = np.zeros(shards, np.int64)
    for r in rows:
        sizes[r["shard"]] = r["n"]
    return sizes


def train(texts: DataFrame) -> Model:
    """Count a single text column, whole, and store the model."""
    spark = texts.sparkSession
    shards, folder = shard_count(spark), work_folder(spark, "language-model")

    def store_words(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes, counts = _merge(table)
        write_array(f"{folder}/words/{key[0].as_py()}.keys", hashes)
        write_array(f"{folder}/words/{key[0].as_py()}.counts", counts.astype("<i8"))
        return pa.table({"shard": [key[0].as_py()], "n": [len(hashes)], "total": [int(counts.sum())]})

    found = count_blocks(texts, lambda c: tokens(c)[0], shards)
    rows = found.groupBy("shard").applyInArrow(store_words, "shard long, n long, total long").collect()
    word_sizes, total = _sizes(rows, shards), sum(r["total"] for r in rows)
    word_folder = f"{folder}/words"
    end = int(find(np.array([END]), word_folder, word_sizes)[0])
    base = np.concatenate([[0], np.cumsum(word_sizes)])

    def pairs_of(column: pa.Array) -> np.ndarray:
        hashes, bounds = tokens(column)
        numbers = find(hashes, word_folder, word_sizes)
        return mix(before(numbers, bounds, end).astype(np.uint64) << np.uint64(32) | numbers.astype(np.uint64))

    def by_word(numbers: np.ndarray) -> list[dict]:
        """Counts of words' numbers times four plus a kind, a row for each shard of words."""
        ids, sums = distinct_counts(numbers)
        at = np.searchsorted(ids, 4 * base.astype(np.uint64))
        one = lambda s: blocks(ids[at[s] : at[s + 1]] - np.uint64(4 * base[s]), sums[at[s] : at[s + 1]], 1).to_pylist()[0]
        return [one(s) | {"shard": int(s)} for s in np.flatnonzero(np.diff(at))]

    def store_pairs(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        keys, counts = _merge(table)
        shard = key[0].as_py()
        write_array(f"{folder}/pairs/{shard}.keys", keys)
        write_array(f"{folder}/pairs/{shard}.counts", counts.astype("<f4"))
        both = _unmix(keys)
        first, second = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
        # Of each pair: its second word has one more context, its first one more follower of some count.
        out = by_word(np.concatenate([4 * second, 4 * first + np.minimum(counts, 3).astype(np.uint64)]))
        seen = [int((counts == n).sum()) for n in (1, 2, 3, 4)]
        out.append({"shard": shard, "keys": None, "counts": None, "seen": [len(keys), *seen]})
        kinds = [("shard", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("seen", pa.list_(pa.int64()))]
        return pa.Table.from_pylist(out, pa.schema(kinds))

    found = count_blocks(texts, pairs_of, shards)
    partial = found.groupBy("shard").applyInArrow(store_pairs, "shard int, keys binary, counts binary, seen array<long>")
    partial = materialize(spark, partial, "word-statistics")
    rows = [{"shard": r["shard"], "n": r["seen"][0], "seen": r["seen"][1:]} for r in partial.where("seen is not null").collect()]
    cut = discounts([sum(r["seen"][i] for r in rows) for i in range(4)])
    pair_sizes = _sizes(rows, shards)

    def store_statistics(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        sums = np.zeros((4, int(word_sizes[shard])), np.int64)
        for packed, counts in zip(table.column("keys").to_pylist(), table.column("counts").to_pylist()):
            keys = unpack(packed).astype(np.int64)
            sums[keys & 3, keys >> 2] += unpack_counts(counts)
        counts = take(base[shard] + np.arange(sums.shape[1]), word_folder, "counts", "<i8", word_sizes)
        write_array(f"{word_folder}/{shard}.left", (cut[1:] @ sums[1:] / counts).astype("<f4"))
        write_array(f"{word_folder}/{shard}.contexts", sums[0].astype("<i8"))
        return pa.table({"n": [[int((sums[0] == n).sum()) for n in (1, 2, 3, 4)] + [int((sums[0] >= 3).sum())]]})

    rows = partial.where("seen is null").groupBy("shard").applyInArrow(store_statistics, "n array<long>").collect()
    n = [sum(r["n"][i] for r in rows) for i in range(5)]
    low = discounts(n[:4])
    free = float(low[1] * n[0] + low[2] * n[1] + low[3] * n[4])
    unseen = free / max(int(pair_sizes.sum()), 1)
    texts_read = int(take(np.array([end]), word_folder, "counts", "<i8", word_sizes)[0])
    triples = count_triples(texts, folder, word_sizes, pair_sizes, end, total - texts_read)
    return Model(folder, word_sizes, pair_sizes, total, int(word_sizes.sum()), end, cut, low, unseen, *triples)


def count_triples(
    texts: DataFrame, folder: str, word_sizes: np.ndarray, pair_sizes: np.ndarray, end: int, total: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Store the trigrams that occur twice or more and their contexts; returns both tables' sizes and the discounts.

    ``total`` is how many trigrams the texts have, repeats included.
    """
    shards = len(pair_sizes)
    kind = pa.schema([("shard", pa.int32()), ("contexts", pa.binary()), ("last", pa.binary()), ("counts", pa.binary())])

    def send(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        contexts, last = (np.concatenate(x) for x in zip(*held))
        contexts, last, counts = distinct_triples(contexts, last, np.ones(len(last), np.int64))
        at = cuts(contexts, shards)
        parts = [(int(s), slice(at[s], at[s + 1])) for s in np.flatnonzero(np.diff(at))]
        rows = [{"shard": s, "contexts": pack(contexts[p]), "last": pack_counts(last[p]), "counts": pack_counts(counts[p])} for s, p in parts]
        return pa.RecordBatch.from_pylist(rows, kind)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, 0):
                hashes, bounds = tokens(part.column(0))
                numbers = find(hashes, f"{folder}/words", word_sizes)
                keys = pair_keys(numbers, before(numbers, bounds, end))
                often = take(find(keys, f"{folder}/pairs", pair_sizes), f"{folder}/pairs", "counts", "<f4", pair_sizes) > 1
                both = often & before(often, bounds, 0)
                held.append((before(keys, bounds, 0)[both], numbers[both]))
                size += len(held[-1][0])
                if size >= HELD_KEYS:
                    yield send(held)
                    held, size = [], 0
        if size:
            yield send(held)

    def store(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        shard, whole = key[0].as_py(), lambda name, read: np.concatenate([read(x) for x in table.column(name).to_pylist()])
        contexts, last, counts = distinct_triples(whole("contexts", unpack), whole("last", unpack_counts), whole("counts", unpack_counts))
        kept = counts > 1
        contexts, last, counts = contexts[kept], last[kept], counts[kept]
        keys = pair(contexts, last.astype(np.uint64))
        order = np.argsort(keys)
        write_array(f"{folder}/triples/{shard}.keys", keys[order])
        write_array(f"{folder}/triples/{shard}.counts", counts[order].astype("<f4"))
        own, first = np.unique(contexts, return_index=True)
        add = lambda x: (np.add.reduceat(x, first) if len(first) else np.zeros(0)).astype("<f4")
        write_array(f"{folder}/contexts/{shard}.keys", own)
        for name, x in (("total", counts), ("twice", (counts == 2).astype(np.int64)), ("more", (counts > 2).astype(np.int64))):
            write_array(f"{folder}/contexts/{shard}.{name}", add(x))
        seen = [len(own), len(keys), int(counts.sum()), *(int((counts == n).sum()) for n in (2, 3, 4))]
        return pa.table({"shard": [shard], "seen": [seen]})

    found = texts.select(F.col(texts.columns[0]).cast("string")).mapInArrow(count, "shard int, contexts binary, last binary, counts binary")
    rows = found.groupBy("shard").applyInArrow(store, "shard long, seen array<long>").collect()
    sizes = [_sizes([{"shard": r["shard"], "n": r["seen"][i]} for r in rows], shards) for i in (0, 1)]
    repeated, *n = (sum(r["seen"][i] for r in rows) for i in (2, 3, 4, 5))
    return *sizes, discounts([total - repeated, *n])


def _score(column: pa.Array, model: Model) -> list[pa.Array]:
    hashes, bounds = tokens(column)
    folder, sizes = f"{model.folder}/words", model.word_sizes
    numbers = find(hashes, folder, sizes)
    known = numbers >= 0
    counts = take(numbers, folder, "counts", "<i8", sizes)
    base = np.log10((counts + 1) / (model.total + model.distinct + 1))
    if model.total:
        contexts = take(numbers, folder, "contexts", "<i8", sizes)
        low = np.where(known, (contexts - model.low_discounts[np.minimum(contexts, 3)]) / model.pair_sizes.sum(), model.unseen)
        previous, left = before(numbers, bounds, model.end), take(numbers, folder, "left", "<f4", sizes, 1)
        end_left = take(np.array([model.end]), folder, "left", "<f4", sizes)[0]
        left, context = before(left, bounds, end_left), before(counts, bounds, _count_of_end(model))
        pairs = f"{model.folder}/pairs"
        keys = pair_keys(numbers, previous)
        seen = take(find(keys, pairs, model.pair_sizes), pairs, "counts", "<f4", model.pair_sizes).astype(np.int64)
        chance = left * low + (seen - model.discounts[np.minimum(seen, 3)]) / np.maximum(context, 1)
        _add_triples(chance, numbers, before(keys, bounds, 0), before(seen, bounds, 0), model)
        score = np.log10(chance)
    else:
        score = np.zeros(len(hashes))
    add = lambda x, kind: pa.array(np.add.reduceat(x.astype(kind), bounds[:-1]) if len(x) else np.zeros(0, kind))
    return [pa.array(np.diff(bounds)), add(known, np.int64), add(base, np.float64), add(score, np.float64)]


def _add_triples(chance: np.ndarray, numbers: np.ndarray, contexts: np.ndarray, times: np.ndarray, model: Model) -> None:
    """Raise bigram probabilities to trigram ones where the two words before, seen ``times``, have stored followers."""
    folder, cut = f"{model.folder}/contexts", model.triple_discounts
    asked = np.flatnonzero(times > 1)
    place = find(contexts[asked], folder, model.context_sizes)
    asked, place = asked[place >= 0], place[place >= 0]
    total, twice, more = (take(place, folder, name, "<f4", model.context_sizes).astype(float) for name in ("total", "twice", "more"))
    own, folder = contexts[asked], f"{model.folder}/triples"
    found = find(pair(own, numbers[asked].astype(np.uint64)), folder, model.triple_sizes, by=own)
    seen = take(found, folder, "counts", "<f4", model.triple_sizes).astype(np.int64)
    left = times[asked] - (total - cut[2] * twice - cut[3] * more)
    chance[asked] = (seen - cut[np.minimum(seen, 3)] + left * chance[asked]) / times[asked]


def _count_of_end(model: Model) -> int:
    return int(take(np.array([model.end]), f"{model.folder}/words", "counts", "<i8", model.word_sizes)[0])


def score(docs: DataFrame, model: Model, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text and its end; ``base_score`` is
    that of a word-count model with one added to each count.  Null and empty texts are
    an end only.  The perplexity is ``pow(10, -score / n_tokens)``.
    """
    columns = "n_tokens long, n_known long, base_score double, score double"
    return annotate(docs, columns, lambda column: _score(column, model), text_column, keep).withColumn(
        "train_tokens", F.lit(model.total).cast("long")
    )
