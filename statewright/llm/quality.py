"""Classify documents as well written or not by the perplexity of a character model.

The model is an interpolated modified Kneser-Ney model of four characters, trained on
texts known to be good.  Counts are made in Spark, one table for each shard of the
sample, and added up.  The alphabet is small (the commonest bytes and one class for the
rest), so counts and probabilities are dense tables of fixed size.

Junk stands out on both sides: symbols and capitals are surprising, endless repetition
is too predictable.  So each language has a lower and an upper limit, quantiles of the
perplexity of all good texts that the model was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statewright.llm.annotate import annotate
from statewright.llm.lm import discounts
from statewright.llm.text import slices, text_bytes
from statewright.session import materialize, stored

ORDER, CLASSES = 4, 48
FULL_LENGTH = 2000  # bytes; longer texts do not get less scatter
START = 0x0A  # texts begin as after a line break
ACCURACY = 1_000_000  # quantiles are exact up to about so many texts, and off by one rank in so many beyond


class CharacterModel(NamedTuple):
    """The class of each byte, and the log10 probability of each run of classes' last one."""

    classes: np.ndarray
    chance: np.ndarray


def grams(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Number of the run of classes that ends at each byte; texts start after line breaks."""
    own = classes[data].astype(np.int32)
    out = own.copy()
    sizes = np.diff(bounds)
    for back in range(1, ORDER):
        before = np.empty_like(own)
        before[back:], before[:back] = own[:-back] if back < len(own) else own[:0], classes[START]
        for k in range(back):
            at = bounds[:-1][sizes > k] + k
            before[at] = classes[START]
        out += before * CLASSES**back
    return out


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Interpolated modified Kneser-Ney probabilities of the last class of each run."""
    size = counts.shape[-1]
    if counts.ndim == 1:
        lower = np.full(size, 1 / size)
    else:
        lower = kneser_ney((counts > 0).sum(0))
    cut = discounts([int((counts == n).sum()) for n in (1, 2, 3, 4)])
    total = counts.sum(-1, keepdims=True)
    taken = cut[np.minimum(counts, 3)]
    left = taken.sum(-1, keepdims=True)
    seen = np.maximum(total, 1)
    return np.where(total > 0, (counts - taken) / seen + left / seen * lower, lower)


def train(texts: DataFrame) -> CharacterModel:
    """Fit the model to a single column of good texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(256, np.int64)
        for batch in batches:
            sums += np.bincount(text_bytes(batch.column(0))[0], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(sums)], ["gram", "n"])

    column = texts.select(F.col(texts.columns[0]).cast("string"))
    common = column.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    ranked = [r["gram"] for r in common.where("n > 0").orderBy(F.desc("n"), "gram").limit(CLASSES - 1).collect()]
    classes = np.full(256, CLASSES - 1, np.uint8)
    classes[np.array(ranked, np.int64)] = np.arange(len(ranked))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(CLASSES**ORDER, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                sums += np.bincount(grams(*text_bytes(part.column(0)), classes), minlength=len(sums))
        full = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(sums[full])], ["gram", "n"])

    found = column.mapInArrow(runs, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CLASSES**ORDER, np.int64)
    counts[found["gram"].to_numpy()] = found["n"].to_numpy()
    chance = kneser_ney(counts.reshape((CLASSES,) * ORDER))
    return CharacterModel(classes, np.log10(chance).astype(np.float32).ravel())


def surprise(column: pa.Array, model: CharacterModel) -> np.ndarray:
    """Mean of -log10 probability over each text's bytes; 0 for empty texts."""
    data, bounds = text_bytes(column)
    if len(data) == 0:
        return np.zeros(len(column))
    sums = np.concatenate([[0], np.cumsum(model.chance[grams(data, bounds, model.classes)], dtype=np.float64)])
    return -np.diff(sums[bounds]) / np.maximum(np.diff(bounds), 1)


def strangeness(surprises: np.ndarray, sizes: np.ndarray, typical: np.ndarray) -> np.ndarray:
    """Distance from the typical surprise; short texts scatter more, so theirs counts less."""
    return (surprises - typical) * np.sqrt(np.minimum(sizes, FULL_LENGTH))


class Judge(NamedTuple):
    """A model with the typical surprise and the lower and upper limit of each language; ``None`` holds for all."""

    model: CharacterModel
    limits: dict[str | None, tuple[float, float, float]]


def good_ids(labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``good_id`` of every document labelled as good, once."""
    return labels.where("quality = 1").select(F.col(id_column).alias("good_id")).where("good_id is not null").distinct()


def for_training(id_column: str) -> Column:
    """Whether a good document is for the model; the others are for the limits."""
    return F.xxhash64(id_column, F.lit("half")) % 2 == 0


def measure(docs: DataFrame, model: CharacterModel, text_column: str, keep: list[str]) -> DataFrame:
    """``surprise`` and ``size`` of each text, beside the columns to ``keep``."""
    compute = lambda c: [pa.array(surprise(c, model)), pa.array(np.diff(text_bytes(c)[1]))]
    return annotate(docs, "surprise double, size long", compute, text_column, keep)


def set_limits(measured: DataFrame, tail: float, least: int) -> dict[str | None, tuple[float, float, float]]:
    """Typical surprise and limits of each language with ``least`` texts or more, and of all, from ``language, surprise, size``."""
    # Each text counts for its language and, under null, for all.
    groups = F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), F.col("language").cast("string"))))
    rows = materialize(measured.sparkSession, measured.where("size > 0"), "surprises").select(groups.alias("group"), "surprise", "size")
    typical = rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("surprise", 0.5, ACCURACY).alias("typical"))
    typical = typical.where(F.col("n") >= least).select(F.col("group").alias("own"), "typical")
    far = (F.col("surprise") - F.col("typical")) * F.sqrt(F.least("size", F.lit(FULL_LENGTH)))
    rows = rows.join(F.broadcast(typical), F.col("group").eqNullSafe(F.col("own"))).select("group", "typical", far.alias("far"))
    ends = F.percentile_approx("far", [tail, 1 - tail], ACCURACY).alias("ends")
    found = rows.groupBy("group").agg(F.first("typical").alias("typical"), ends).collect()
    return {None: (0.0, -np.inf, np.inf)} | {r["group"]: (r["typical"], *r["ends"]) for r in found}


def fit(
    trusted: DataFrame,
    tail: float = 0.001,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    least: int = 100,
) -> Judge:
    """Train on one half of some trusted documents and set the limits by the other.

    A share ``tail`` of good texts lies beyond each limit.  Languages with fewer than
    ``least`` texts, and documents without a language, use the limits of all.
    """
    part = for_training(id_column)
    model = train(trusted.where(part).select(text_column))
    measured = measure(trusted.where(~part), model, text_column, [language_column])
    return Judge(model, set_limits(measured.withColumnRenamed(language_column, "language"), tail, least))


def fit_labelled(
    docs: DataFrame,
    labels: DataFrame,
    tail: float = 0.001,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    least: int = 100,
) -> Judge:
    """Train on one half of all documents labelled as good and set the limits by the other, as ``fit`` does.

    Only texts for the model move to meet their labels, and are stored as training reads them
    twice.  The others are measured where they are, and only the measures meet the labels.
    """
    good, part = good_ids(labels, id_column), for_training(id_column)
    same = F.col(id_column) == F.col("good_id")
    texts = docs.where(part).select(id_column, text_column).join(good, same, "left_semi").select(text_column)
    model = train(stored(docs.sparkSession, texts, "good-texts"))
    measured = measure(docs.where(~part), model, text_column, [id_column, language_column]).join(good, same, "left_semi")
    return Judge(model, set_limits(measured.select(F.col(language_column).alias("language"), "surprise", "size"), tail, least))


def judge(
    docs: DataFrame, judge: Judge, text_column: str = "text", language_column: str = "lang", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``perplexity`` (per byte), ``strangeness`` and ``rejected``.

    Null and empty texts have perplexity 1 and are rejected: they hold nothing to learn from.
    """

    def compute(column: pa.Array, languages: pa.Array) -> list[pa.Array]:
        limits = np.array([judge.limits.get(x, judge.limits[None]) for x in languages.to_pylist()]).reshape(-1, 3)
        surprises, sizes = surprise(column, judge.model), np.diff(text_bytes(column)[1])
        far = np.where(sizes > 0, strangeness(surprises, sizes, limits[:, 0]), 0)
        rejected = (sizes == 0) | (far < limits[:, 1]) | (far > limits[:, 2])
        return [pa.array(10**surprises), pa.array(far), pa.array(rejected)]

    columns = "perplexity double, strangeness double, rejected boolean"
    return annotate(docs, columns, compute, text_column, keep, also=[language_column])
