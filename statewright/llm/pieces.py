"""Encode and decode texts with a SentencePiece vocabulary of the merge type.

Each text is normalised and cut where no piece of the vocabulary can reach across, so
mostly between words.  In each part the adjacent pairs of symbols that form a piece wait
in an agenda; the pair with the best score is merged first, the leftmost among equals,
and the merged symbol offers new pairs with its neighbours.  Symbols that are no pieces
become bytes.  The agendas of all short parts of a batch are arrays that advance together,
one merge for each part at a time; long parts have a heap of their own.  Tasks remember
parts they have encoded, since words come back often.

In every Arrow batch the ``sentencepiece`` library encodes the same parts, and ``agrees``
tells whether both give the same ids for all parts of a text.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from statewright.llm.annotate import annotate

SPACE = "▁"
REMEMBERED = 800_000  # parts a worker keeps
SHORT = 40  # symbols of a part that is merged along with others


class Vocabulary:
    """Pieces of a model file with their ids and scores."""

    def __init__(self, model: bytes):
        self.library = lib = SentencePieceProcessor(model_proto=model)
        every = range(lib.vocab_size())
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(lib.is_byte(i) for i in self.bytes):
            raise ValueError("the vocabulary has no pieces for single bytes")
        normal = [i for i in every if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in normal}
        self.costs = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach over spaces")
        self.parts = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self.known: dict[str, list[int]] = {}
        self.wrong: set[str] = set()  # parts that the library encodes otherwise
        self._number_pairs()

    def _number_pairs(self) -> None:
        """Number all symbols; keep which two join to which, and the rank of their cost, sorted by the two."""
        symbols = list(dict.fromkeys(chain(self.ids, chain.from_iterable(self.ids))))
        number = {s: i for i, s in enumerate(symbols)}
        self.outputs = [self._output(s) for s in symbols]
        self.of_char = np.arange(len(symbols), len(symbols) + 0x110000)
        for s, i in number.items():
            if len(s) == 1:
                self.of_char[ord(s)] = i
        ranks = {cost: i for i, cost in enumerate(sorted(set(self.costs.values())))}
        self.base = len(symbols) + 0x110000
        cuts = ((p, p[:i], p[i:]) for p in self.ids for i in range(1, len(p)))
        joins = sorted((number[a] * self.base + number[b], ranks[self.costs[p]], number[p]) for p, a, b in cuts if a in number and b in number)
        self.pairs, self.ranks, self.joined = np.array(joins, np.int64).reshape(-1, 3).T.copy()

    def _output(self, symbol: str) -> list[int]:
        found = self.ids.get(symbol)
        return [found] if found is not None else [self.bytes[b] for b in symbol.encode()]

    def _find(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which pair the symbols at ``at`` form with the next ones of their part, -1 if none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        both = symbols[at] * self.base + symbols[after]
        place = np.minimum(np.searchsorted(self.pairs, both), len(self.pairs) - 1)
        return np.where((self.pairs[place] == both) & (owner[at] == owner[after]) & (after > at), place, -1)

    def merge_all(self, parts: list[str]) -> list[list[int]]:
        """Ids of many short parts: each round merges the best pair of every part that has one."""
        if not parts:
            return []
        symbols = self.of_char[np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")]
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        join = self._find(symbols, owner, np.arange(len(symbols)))  # of each symbol with the next
        done = []
        while len(symbols):
            at = np.flatnonzero(join >= 0)
            waiting = np.zeros(len(parts), bool)
            waiting[owner[at]] = True
            active = waiting[owner]
            done.append((owner[~active], symbols[~active]))
            if len(at) == 0:
                break
            first = np.flatnonzero(np.diff(owner[at], prepend=-1))
            best = np.minimum.reduceat(self.ranks[join[at]] << 32 | at, first) & 0xFFFFFFFF
            symbols[best] = self.joined[join[best]]
            active[best + 1] = False
            merged = np.cumsum(active)[best] - 1
            symbols, owner, join = symbols[active], owner[active], join[active]
            for changed in (merged, merged[merged > 0] - 1):
                join[changed] = self._find(symbols, owner, changed)
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(parts)))
        outputs, count = self.outputs, len(self.outputs)
        ids = [outputs[s] if s < count else self._output(chr(s - count)) for s in symbols[order].tolist()]
        return [list(chain.from_iterable(ids[a:b])) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge(self, part: str) -> list[int]:
        """Ids of a part of a text, by merging its best pair again and again."""
        costs, symbols = self.costs, list(part)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        after[-1] = -1
        agenda = [(costs[both], i, i + 1, both) for i, both in enumerate(map("".join, zip(symbols, symbols[1:]))) if both in costs]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, both = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(both):
                continue  # one of the two has been merged with another symbol since
            symbols[left], symbols[right] = both, ""
            after[left] = follower = after[right]
            if follower >= 0:
                before[follower] = left
            for a, b in ((before[left], left), (left, follower)):
                if a >= 0 and b >= 0 and (joined := symbols[a] + symbols[b]) in costs:
                    heapq.heappush(agenda, (costs[joined], a, b, joined))
        return list(chain.from_iterable(map(self._output, filter(None, symbols))))

    def check(self, parts: list[str]) -> None:
        """Compare with the library, which gets each part behind a word of its own."""
        before = self.library.encode("a")
        for part, found in zip(parts, self.library.encode(["a" + p for p in parts], num_threads=1)):
            if found != before + self.known[part]:
                self.wrong.add(part)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """Ids of each text, and whether the library agrees."""
        known = self.known
        cut = [self.parts.findall(t) for t in self.library.normalize(texts)]
        every = set(chain.from_iterable(cut))
        if len(known) + len(every) > REMEMBERED:
            known.clear()
        new = [p for p in every if p not in known]
        short, long = [p for p in new if len(p) <= SHORT], [p for p in new if len(p) > SHORT]
        known.update(zip(short, self.merge_all(short)))
        known.update((p, self.merge(p)) for p in long)
        self.check(new)
        ids = [list(chain.from_iterable(map(known.__getitem__, parts))) for parts in cut]
        agrees = [self.wrong.isdisjoint(parts) for parts in cut] if self.wrong else [True] * len(cut)
        for p in long:
            del known[p]
        return ids, agrees


@lru_cache(2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _tokens(column: pa.Array, model: bytes) -> list[pa.Array]:
    vocab = vocabulary(model)
    texts = [t or "" for t in column.to_pylist()]
    ids, agrees = vocab.encode(texts)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())
    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), flat)
    return [pa.array(sizes), lists, pa.array([vocab.library.decode(i) for i in ids], pa.string()), pa.array(agrees, pa.bool_())]


def tokenize(docs: DataFrame, model_file: str, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids``, ``decoded`` (the text that the ids stand for) and ``agrees``.

    ``model_file`` is read once and sent to the tasks, which need no access to it.  The ids
    have no begin or end marks.  Null texts count as empty and have no ids.  Existing
    columns with the names of the new ones are replaced.  A text is held in memory whole,
    with its ids.  Vocabularies need pieces for single bytes; pieces that users defined are
    not supported, and ``agrees`` is false where a text has one.
    """
    with open(os.fspath(model_file), "rb") as f:
        model = f.read()
    columns = "n_tokens long, ids array<int>, decoded string, agrees boolean"
    return annotate(docs, columns, lambda column: _tokens(column, model), text_column, keep)
