"""Score texts for toxicity with a bidirectional gated recurrent network.

Each word enters as the sum of two inputs: an embedding of the word itself, if the training
texts have it often enough, and the mean embedding of its character trigrams.  The network reads
overlapping windows of words in both directions, attention pools the states of a window
into one vector, and a logistic unit scores it.  A text's score comes from its worst window.

Training runs in numpy on a bounded sample of labelled texts; scoring runs in Spark over all
windows of all texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statewright.llm.annotate import annotate
from statewright.llm.text import NOT_ALNUM, Words, text_bytes, words

WINDOW, STRIDE = 32, 24
HIDDEN, INPUT, ATTENTION = 8, 12, 8
TRIGRAMS = 1 << 12

Parameters = dict[str, np.ndarray]


class Detector(NamedTuple):
    """Known words (sorted hashes), the network, and the line from a window's to a text's logit."""

    vocabulary: np.ndarray
    parameters: Parameters
    slope: float
    offset: float


class Vocabulary(NamedTuple):
    """Distinct words of some texts: number of each in the known words (0: unknown), and its trigrams."""

    word: np.ndarray
    trigrams: np.ndarray
    bounds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def distinct(data: np.ndarray, found: Words, vocabulary: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
    """The distinct words, and the number of each word of the texts among them."""
    hashes, first, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
    at = np.searchsorted(vocabulary, hashes)
    at[at == len(vocabulary)] = 0
    known = np.where(vocabulary[at] == hashes, at + 1, 0) if len(vocabulary) else np.zeros(len(hashes), np.int64)
    starts, sizes = found.starts[first], (found.ends - found.starts)[first]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    place = np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])
    letters = data[place].astype(np.uint32) | 0x20
    key = letters << np.uint32(16)
    inner = np.ones(len(key), bool)
    inner[bounds[:-1]] = False
    key[1:] |= np.where(inner[1:], letters[:-1], 0).astype(np.uint32) << np.uint32(8)
    key[:-1] |= np.where(inner[1:], letters[1:], 0).astype(np.uint32)
    return Vocabulary(known, (key * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64), bounds), inverse


def inputs(p: Parameters, v: Vocabulary) -> np.ndarray:
    """Input vector of each distinct word."""
    if len(v.word) == 0:
        return np.zeros((0, INPUT), np.float32)
    sizes = np.diff(v.bounds)[:, None].astype(np.float32)
    return p["words"][v.word] + np.add.reduceat(p["trigrams"][v.trigrams], v.bounds[:-1], axis=0) / sizes


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of every window; the last ends with the text, and a text without words has none."""
    sizes = np.diff(bounds)
    n = np.where(sizes > 0, 1 + np.maximum(-(-(sizes - WINDOW) // STRIDE), 0), 0)
    text = np.repeat(np.arange(len(sizes)), n)
    start = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    return text, bounds[text] + np.minimum(start, np.maximum(sizes[text] - WINDOW, 0))


def places(text: np.ndarray, start: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Word positions of each window, -1 past the end of its text."""
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < bounds[text + 1][:, None], at, -1)


def _read(x: np.ndarray, real: np.ndarray, r: np.ndarray, order: range, trace: list | None = None) -> np.ndarray:
    """States of a gated recurrent layer, given the projected inputs of each step."""
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    out = np.empty((x.shape[0], x.shape[1], HIDDEN), np.float32)
    for t in order:
        inner = h @ r
        gates = _sigmoid(x[t, :, : 2 * HIDDEN] + inner[:, : 2 * HIDDEN])
        z, g = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[t, :, 2 * HIDDEN :] + g * inner[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((t, h, z, g, new, inner[:, 2 * HIDDEN :]))
        h = h + real[t] * (1 - z) * (new - h)
        out[t] = h
    return out


def _forward(p: Parameters, embedded: np.ndarray, at: np.ndarray, trace: dict | None = None) -> np.ndarray:
    """Logit of each window; ``at`` has a row of ``embedded`` for each step, -1 for none."""
    steps = np.ascontiguousarray(at.T)
    real = (steps >= 0).astype(np.float32)[:, :, None]
    states = []
    for way, order in (("ahead", range(WINDOW)), ("back", range(WINDOW - 1, -1, -1))):
        projected = embedded @ p[f"{way} in"] + p[f"{way} bias"]
        log = None if trace is None else trace.setdefault(way, [])
        states.append(_read(projected[steps], real, p[f"{way} state"], order, log))
    both = np.concatenate(states, 2)
    keys = np.tanh(both @ p["attention in"])
    weight = np.exp(keys @ p["attention out"]) * real[:, :, 0]
    weight /= weight.sum(0)
    pooled = np.einsum("tb,tbh->bh", weight, both)
    if trace is not None:
        trace.update(real=real, both=both, keys=keys, weight=weight, pooled=pooled, steps=steps)
    return pooled @ p["out"] + p["out bias"][0]


def _backward(p: Parameters, embedded: np.ndarray, trace: dict, slope: np.ndarray) -> tuple[Parameters, np.ndarray]:
    """Gradients of the parameters and of ``embedded``, given those of the logits."""
    g = {"out": trace["pooled"].T @ slope, "out bias": slope.sum(keepdims=True)}
    pooled = np.outer(slope, p["out"])
    both, keys, weight = trace["both"], trace["keys"], trace["weight"]
    gain = np.einsum("bh,tbh->tb", pooled, both)
    energy = weight * (gain - (weight * gain).sum(0))
    g["attention out"] = np.einsum("tb,tba->a", energy, keys)
    inner = energy[:, :, None] * p["attention out"] * (1 - keys**2)
    g["attention in"] = np.einsum("tbh,tba->ha", both, inner)
    states = weight[:, :, None] * pooled + inner @ p["attention in"].T
    words_slope = np.zeros_like(embedded)
    used = np.maximum(trace["steps"], 0)
    for way, own in (("ahead", slice(None, HIDDEN)), ("back", slice(HIDDEN, None))):
        r, projected = p[f"{way} state"], np.zeros((*trace["steps"].shape, 3 * HIDDEN), np.float32)
        g[f"{way} state"] = np.zeros_like(r)
        h_slope = np.zeros((both.shape[1], HIDDEN), np.float32)
        for t, h, z, gate, new, inner_new in reversed(trace[way]):
            h_slope = h_slope + states[t][:, own]
            moved = h_slope * trace["real"][t]
            pre_new = moved * (1 - z) * (1 - new**2)
            pre_z = -moved * (new - h) * z * (1 - z)
            pre_gate = pre_new * inner_new * gate * (1 - gate)
            projected[t] = np.concatenate([pre_z, pre_gate, pre_new], 1)
            recurrent = np.concatenate([pre_z, pre_gate, pre_new * gate], 1)
            g[f"{way} state"] += h.T @ recurrent
            h_slope = h_slope - moved * (1 - z) + recurrent @ r.T
        g[f"{way} bias"] = projected.sum((0, 1))
        g[f"{way} in"] = np.einsum("tbe,tbg->eg", embedded[used], projected)
        np.add.at(words_slope, used, projected @ p[f"{way} in"].T)
    return g, words_slope


def _start(known: int, rng: np.random.Generator) -> Parameters:
    normal = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
    p = {"words": normal(known + 1, INPUT, scale=0.1), "trigrams": normal(TRIGRAMS, INPUT, scale=0.1)}
    for way in ("ahead", "back"):
        p[f"{way} in"] = normal(INPUT, 3 * HIDDEN, scale=0.4)
        p[f"{way} state"] = normal(HIDDEN, 3 * HIDDEN, scale=0.3)
        p[f"{way} bias"] = np.zeros(3 * HIDDEN, np.float32)
    p["attention in"] = normal(2 * HIDDEN, ATTENTION, scale=0.3)
    p["attention out"] = normal(ATTENTION, scale=0.3)
    return p | {"out": normal(2 * HIDDEN, scale=0.3), "out bias": np.zeros(1, np.float32)}


def _window_logits(p: Parameters, embedded: np.ndarray, number: np.ndarray, bounds: np.ndarray, block: int = 8192) -> tuple[np.ndarray, np.ndarray]:
    text, start = windows(bounds)
    out = np.empty(len(text), np.float32)
    for k in range(0, len(text), block):
        at = places(text[k : k + block], start[k : k + block], bounds)
        out[k : k + block] = _forward(p, embedded, np.where(at >= 0, number[at], -1))
    return text, out


def _worst(text: np.ndarray, logits: np.ndarray, rows: int) -> np.ndarray:
    worst = np.full(rows, -np.inf)
    np.maximum.at(worst, text, logits)
    return worst


def fit(texts: list[str], toxic: np.ndarray, rate: float = 0.5, updates: int = 280, batch: int = 256, least: int = 4) -> Detector:
    """Train on labelled texts; ``rate`` is the share of toxic texts where the model will be used.

    A toxic text need not be toxic throughout, so it is represented by its window with the
    strongest evidence: at first by how much more often its words occur in toxic texts, then
    by the network itself.  Clean texts are represented likewise, and by a random window.
    """
    rng = np.random.default_rng(11)
    data, at = text_bytes(pa.array(texts, pa.string()))
    found = words(data, at, NOT_ALNUM)
    text_of = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    once = np.unique(np.stack([found.hashes, text_of.astype(np.uint64)], 1), axis=0)
    hashes, inverse = np.unique(once[:, 0], return_inverse=True)
    bad = np.bincount(inverse, toxic[once[:, 1].astype(np.int64)], len(hashes))
    every = np.bincount(inverse, minlength=len(hashes))
    vocabulary = hashes[every >= least]
    v, number = distinct(data, found, vocabulary)
    share = min(max(toxic.mean(), 1e-3), 0.999) if len(toxic) else 0.5
    evidence = np.log((bad + share) / (every + 1) / share)[np.searchsorted(hashes, found.hashes)]
    evidence = np.maximum(evidence, 0) * (every >= least)[np.searchsorted(hashes, found.hashes)]
    text, start = windows(found.bounds)
    sums = np.concatenate([[0], np.cumsum(evidence**2)])
    guide = sums[np.minimum(start + WINDOW, found.bounds[text + 1])] - sums[start]
    p, rounds = _start(len(vocabulary), rng), 0
    first, second = ({k: np.zeros_like(x) for k, x in p.items()} for _ in range(2))
    epochs = -(-updates * batch // max(2 * len(texts), 1))
    for epoch in range(epochs if len(text) else 0):
        if epoch and epoch % max(3, epochs // 4) == 0:
            guide = _window_logits(p, inputs(p, v), number, found.bounds)[1]
        order = np.lexsort((rng.random(len(text)), guide, text))
        top = order[np.append(text[order][1:] != text[order][:-1], True)]
        spare = rng.choice(np.flatnonzero(toxic[text] == 0), min(len(top), int((toxic[text] == 0).sum())), replace=False)
        use = rng.permutation(np.concatenate([top, spare]))
        for k in range(0, len(use), batch):
            rows, rounds = use[k : k + batch], rounds + 1
            where = places(text[rows], start[rows], found.bounds)
            own, compact = np.unique(number[where[where >= 0]], return_inverse=True)
            steps = np.full(where.shape, -1)
            steps[where >= 0] = compact
            sizes = np.diff(v.bounds)[own]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            letters = v.trigrams[np.repeat(v.bounds[own] - bounds[:-1], sizes) + np.arange(bounds[-1])]
            small, trace = Vocabulary(v.word[own], letters, bounds), {}
            embedded = inputs(p, small)
            slope = (_sigmoid(_forward(p, embedded, steps, trace)) - toxic[text[rows]]).astype(np.float32) / len(rows)
            g, by_word = _backward(p, embedded, trace, slope)
            g["words"], g["trigrams"] = np.zeros_like(p["words"]), np.zeros_like(p["trigrams"])
            np.add.at(g["words"], small.word, by_word)
            np.add.at(g["trigrams"], letters, np.repeat(by_word / sizes[:, None], sizes, axis=0))
            for name, x in p.items():  # Adam
                first[name] += 0.1 * (g[name] - first[name])
                second[name] += 0.001 * (g[name] ** 2 - second[name])
                x -= 0.01 * (first[name] / (1 - 0.9**rounds)) / (np.sqrt(second[name] / (1 - 0.999**rounds)) + 1e-8)
    worst = _worst(*_window_logits(p, inputs(p, v), number, found.bounds), len(texts))
    slope, offset = _line(worst[np.isfinite(worst)], toxic[np.isfinite(worst)])
    odds = lambda x: np.log(x / (1 - x))
    return Detector(vocabulary, p, slope, offset + float(odds(min(max(rate, 1e-3), 0.999)) - odds(share)))


def _line(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make the logits of worst windows fit the labels of texts."""
    if len(set(toxic.tolist())) < 2:
        return 1.0, 0.0 if len(toxic) and toxic[0] else -4.0
    x, line = np.stack([logits, np.ones(len(logits))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        chance = _sigmoid(x @ line)
        curve = x.T @ (x * (chance * (1 - chance) + 1e-6)[:, None]) + 1e-3 * np.eye(2)
        line -= np.linalg.solve(curve, x.T @ (chance - toxic) + 1e-3 * (line - [1, 0]))
    return float(max(line[0], 0.05)), float(line[1])


def score(column: pa.Array, model: Detector) -> np.ndarray:
    """Chance that each text is toxic; texts without words score as low as any."""
    data, at = text_bytes(column)
    found = words(data, at, NOT_ALNUM)
    v, number = distinct(data, found, model.vocabulary)
    worst = _worst(*_window_logits(model.parameters, inputs(model.parameters, v), number, found.bounds), len(column))
    return np.where(np.isfinite(worst), _sigmoid(model.slope * np.where(np.isfinite(worst), worst, 0) + model.offset), 0.0)


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int, text_bytes: int = 10_000, id_column: str = "doc_id") -> DataFrame:
    """``text, toxic`` of at most ``size`` labelled documents, as many toxic as clean ones if there are.

    Texts of more than ``text_bytes`` are not trained on, which bounds the sample.
    """
    known = labels.where("toxic is not null").select(F.col(id_column).alias("labelled_id"), "toxic")
    halves = [known.where(f"toxic = {x}").orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(size // 2) for x in (0, 1)]
    chosen = F.broadcast(halves[0].unionAll(halves[1]))
    short = docs.where(F.octet_length("text") <= text_bytes)
    return short.join(chosen, F.col(id_column) == F.col("labelled_id")).orderBy("labelled_id").select("text", "toxic")


def detect(docs: DataFrame, model: Detector, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 if the score is a half or more).

    Null and empty texts have no windows and score 0.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        chance = score(column, model).astype(np.float64)
        return [pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))]

    return annotate(docs, "score double, predicted int", compute, text_column, keep, slice_bytes=1 << 20)
