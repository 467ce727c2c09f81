"""Identify the language of texts with error-correcting output codes.

Each language has a codeword.  For each bit a binary classifier over hashed byte n-grams
(log odds of the languages whose bit is set against the others, from counts of all
training texts) predicts that bit.  Decoding adds up, for each language, the loss of every
bit, weighted by how reliably its classifier tells that language, and takes the least.
A text whose two best languages are close is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statewright.llm.annotate import annotate
from statewright.llm.text import LOWER, slices, text_bytes

BUCKETS = 1 << 16
UNKNOWN = "und"


class Identifier(NamedTuple):
    """Languages, their codewords (-1 or 1), bucket weights of each bit's classifier, and bit weights of each language."""

    languages: list[str]
    code: np.ndarray
    odds: np.ndarray
    weights: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """All splits of up to five languages; for more, the most distant of some random codes of 10 log2(n) bits."""
    if languages <= 5:
        bits = np.arange(2 ** (languages - 1) - 1)[None, :] >> np.arange(languages - 1)[:, None] & 1
        return np.vstack([np.ones(bits.shape[1], np.int64), 2 * bits - 1])
    rng, best, far = np.random.default_rng(5), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, int(np.ceil(10 * np.log2(languages)))))
        apart = (code.shape[1] - code @ code.T) // 2 + np.eye(languages, dtype=np.int64) * code.shape[1]
        splits = np.abs(code.sum(0)).max() < languages
        if splits and apart.min() > far:
            best, far = code, apart.min()
    return best


def grams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bucket of the lower-case letters (and other scripts' bytes) at each byte and the two before it in its text; the rest are spaces."""
    table = np.frombuffer(LOWER, np.uint8).copy()
    table[[c for c in range(128) if not chr(c).isalpha()]] = 0x20
    own = table[data].astype(np.uint32)
    key, sizes = own.copy(), np.diff(bounds)
    for back in (1, 2):
        before = np.full_like(own, 0x20)
        before[back:] = own[:-back]
        for k in range(back):
            before[bounds[:-1][sizes > k] + k] = 0x20
        key |= before << np.uint32(8 * back)
    return (key * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> Identifier:
    """Count the n-grams of all texts with a language, whole."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, 1):
                data, bounds = text_bytes(part.column(1))
                found = grams(data, bounds)
                names = np.array(part.column(0).to_pylist(), object)
                for name in set(names.tolist()):
                    own = np.repeat(names == name, np.diff(bounds))
                    held = sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                    held += np.bincount(found[own], minlength=BUCKETS)
        for name, held in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([held.tobytes()], pa.binary())], ["language", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                total += np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()], pa.binary())], ["language", "counts"])

    texts = labelled.where(F.col(language_column).isNotNull()).select(
        F.col(language_column).cast("string"), F.col(text_column).cast("string")
    )
    kind = "language string, counts binary"
    rows = sorted(texts.mapInArrow(count, kind).groupBy("language").applyInArrow(add, kind).collect())
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in rows], np.float64).reshape(-1, BUCKETS)
    share = (counts + 0.1) / (counts.sum(1, keepdims=True) + 0.1 * BUCKETS)
    if len(rows) < 2:
        none = np.zeros((len(rows), 0))
        return Identifier([r["language"] for r in rows], none, np.zeros((BUCKETS, 0), np.float32), none)
    code = codewords(len(rows))
    mean = lambda side: np.stack([share[code[:, b] == side].mean(0) for b in range(code.shape[1])], 1)
    odds = np.log(mean(1) / mean(-1))
    reliable = np.maximum(code * (share @ odds), 0.01)
    return Identifier([r["language"] for r in rows], code, odds.astype(np.float32), reliable / reliable.sum(1, keepdims=True))


def _has_letter(data: np.ndarray) -> bool:
    letters = ((data | 0x20) - np.uint8(0x61)) < 26
    return bool(letters.any()) or any(c.isalpha() for c in data.tobytes().decode("utf-8", "ignore"))


def decode(column: pa.Array, model: Identifier, close: float) -> list[pa.Array]:
    """Language, score and whether it is ambiguous."""
    data, bounds = text_bytes(column)
    rows, bits = len(column), model.odds.shape[1]
    found, sizes = grams(data, bounds), np.diff(bounds)
    votes = np.zeros((rows, bits))
    for b in range(bits):
        sums = np.concatenate([[0], np.cumsum(model.odds[found, b], dtype=np.float64)])
        votes[:, b] = np.diff(sums[bounds]) / np.sqrt(np.maximum(sizes, 1))
    loss = np.stack([np.logaddexp(0, -votes * code) @ w for code, w in zip(model.code, model.weights)], 1) if bits else np.zeros((rows, len(model.languages)))
    letters = np.array([n > 0 and _has_letter(data[a : a + n]) for a, n in zip(bounds, sizes)], bool)
    if not model.languages:
        letters[:] = False
        loss = np.zeros((rows, 1))
    chance = np.exp(loss.min(1, keepdims=True) - loss)
    chance /= chance.sum(1, keepdims=True)
    best = chance.argmax(1)
    ranked = np.sort(chance, 1)
    doubtful = ~letters | (ranked[:, -1] - (ranked[:, -2] if ranked.shape[1] > 1 else 0) < close)
    names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, letters)]
    return [pa.array(names, pa.string()), pa.array(np.where(letters, ranked[:, -1], 0.0)), pa.array(doubtful)]


def identify(
    docs: DataFrame, model: Identifier, text_column: str = "text", keep: list[str] | None = None, close: float = 0.1
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Texts without a letter, null and empty ones included, are ``und`` with score 0, as are
    all texts if there was no text to train on.
    """
    return annotate(docs, "lang_pred string, score double, ambiguous boolean", lambda c: decode(c, model, close), text_column, keep)
