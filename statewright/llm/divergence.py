"""How the words of each source differ from those of the others in its language.

Terms are runs of letters, counted exactly over all texts.  Tasks pack terms of up to 8
bytes into one 64-bit word and terms of up to 16 into two, sort them by radix and count
equal neighbours; longer terms are sorted as bytes, in buckets of similar length.  Spark
adds the tasks' counts up and keeps the terms of each language that enough documents have.

A term's share of a source is a whole number of billionths, with one added to each count.
The divergence of two sources adds (p - q)^2 / q, rounded down, over all kept terms; all
sums are whole numbers, so results do not depend on the order of the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statewright.llm.text import LOWER, slices, text_bytes
from statewright.session import materialize

UNIT = 1_000_000_000
SLICE = 8 << 20
SMALL = 100_000  # groups that are sent to all tasks; more are joined by shuffling
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of letters starts and ends; runs stop at the edges of texts."""
    steps = np.diff(np.concatenate([[False], _LETTER[data], [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    inner = np.unique(bounds[1:-1])
    inner = inner[(inner > 0) & (inner < len(data))]
    split = inner[_LETTER[data[inner]] & _LETTER[data[inner - 1]]]
    return np.sort(np.concatenate([starts, split])), np.sort(np.concatenate([ends, split]))


def by_radix(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` sorted by the 64-bit words it points to, 16 bits at a time; equal words keep their order."""
    for digit in range(4):
        part = (words >> np.uint64(16 * digit)).astype(np.uint16)
        if len(part) and (part != part[0]).any():
            order = order[np.argsort(part[order], kind="stable")]
    return order


def _eight(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Up to 8 bytes from each place, the first in the highest bits, zeros after ``size``."""
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))[at].astype(np.uint64)
    gone = (8 * (8 - np.clip(size, 0, 8))).astype(np.uint64)
    return words >> gone << gone


def count_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray, groups: np.ndarray) -> Iterator[tuple]:
    """Distinct terms of each group: the group, a place where the term stands, its count and its documents.

    Terms come in the order of their documents.
    """
    size = ends - starts
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    longest = int(size.max(initial=0))
    edges = [0, 8, 16]
    while edges[-1] < longest:
        edges.append(2 * edges[-1])
    for low, high in zip(edges, edges[1:]):
        own = np.flatnonzero((size > low) & (size <= high))
        if len(own) == 0:
            continue
        at, length = starts[own], size[own]
        order = np.arange(len(own))
        if high <= 16:
            keys = [_eight(padded, at + k, length - k) for k in range(0, high, 8)]
            for words in reversed(keys):
                order = by_radix(words, order)
        else:
            text = np.zeros((len(own), high), np.uint8)
            inside = np.arange(high) < length[:, None]
            text[inside] = data[(at[:, None] + np.arange(high))[inside]]
            keys = [text.view(f"S{high}").ravel()]
            order = np.argsort(keys[0], kind="stable")
        order = by_radix(groups[docs[own]].astype(np.uint64), order)
        differ = lambda x: x[order][1:] != x[order][:-1]
        new = np.concatenate([[True], np.logical_or.reduce([differ(k) for k in (*keys, groups[docs[own]])])])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(order)))
        other_doc = new | np.concatenate([[True], differ(docs[own])])
        yield groups[docs[own[order[first]]]], own[order[first]], count, np.add.reduceat(other_doc.astype(np.int64), first)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    place = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[place])).cast(pa.string())


def term_counts(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """``lang, source, term, n, docs``: what each slice of documents has of each term; null counts as ''."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2, SLICE):
                data, bounds = text_bytes(part.column(2))
                data = np.frombuffer(LOWER, np.uint8)[data]
                names = pa.StructArray.from_arrays([part.column(0), part.column(1)], ["lang", "source"])
                pairs: dict[tuple, int] = {}
                groups = np.array([pairs.setdefault((x["lang"], x["source"]), len(pairs)) for x in names.to_pylist()], np.int64)
                starts, ends = letter_runs(data, bounds)
                owners = np.searchsorted(bounds, starts, "right") - 1
                for group, which, count, have in count_runs(data, starts, ends, owners, groups):
                    labels = [pa.array([p[i] for p in pairs], pa.string()).take(pa.array(group)) for i in (0, 1)]
                    terms = _strings(data, starts[which], ends[which])
                    yield pa.RecordBatch.from_arrays([*labels, terms, pa.array(count), pa.array(have)], ["lang", "source", "term", "n", "docs"])

    columns = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (lang, source, text)]
    return docs.select(*columns).toDF("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, total: np.ndarray, distinct: int) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / (total + distinct)), by long division in steps that fit 64 bits."""
    below = total + distinct
    whole, rest = np.divmod(counts + 1, below)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + digit
    return whole + 1


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over this task's terms for every two sources of a language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = batch.filter(pc.equal(langs.indices, code))
            totals, distinct = np.array(own.column("totals")[0].as_py(), np.int64), own.column("distinct")[0].as_py()
            sums.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
            counts = np.zeros((own.num_rows, len(totals)), np.int64)
            row = np.repeat(np.arange(own.num_rows), pc.list_value_length(own.column("sources")))
            counts[row, pc.list_flatten(own.column("sources"))] = pc.list_flatten(own.column("counts"))
            p = shares(counts, totals, distinct)
            for other in range(len(totals)):
                sums[lang][:, other] += _differences(p, p[:, [other]]).sum(0)
    for lang, values in sums.items():
        size = len(values)
        a, b = np.divmod(np.arange(size * size), size)
        use = np.flatnonzero(a != b)
        columns = [pa.array([lang] * len(use), pa.string()), pa.array(a[use]), pa.array(b[use]), pa.array(values.ravel()[use])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])


def audit(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has the divergence of a source from each other one of its language, part
    ``term`` the ``top`` terms that are most overused in the source compared with the whole
    language.  Terms count from ``least_docs`` documents of the language on.  Null texts,
    languages and sources count as ''.  A source without terms still has its pairs; in a
    language without kept terms all divergences are 0.  Ranks follow the value, then the
    item by its bytes.  An empty table gives an empty result.  ``docs`` needs the columns
    text, lang and source; others are ignored.  Tasks hold a square of numbers for the
    sources of a language.
    """
    spark = docs.sparkSession
    every = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    counted = term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by_source")
    )
    kept = materialize(spark, kept.where(F.col("docs") >= least_docs).drop("docs"), "terms")

    single = kept.select("lang", "term", F.col("n").alias("all"), F.inline("by_source"))
    own = single.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("lang_total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = every.join(own, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "distinct", "lang_total"])
    groups = materialize(spark, groups.withColumn("place", place), "sources")
    few = F.broadcast if groups.count() <= SMALL else lambda x: x

    order = F.array_sort(F.collect_list(F.struct("place", "source", "total")))
    members = groups.groupBy("lang", "distinct").agg(order.alias("members"))
    numbers = F.map_from_entries(F.transform("members", lambda m: F.struct(m["source"], m["place"])))
    rows = kept.join(few(members.select("lang", "distinct", F.col("members.total").alias("totals"), numbers.alias("places"))), "lang").select(
        "lang",
        "distinct",
        "totals",
        F.transform("by_source", lambda s: F.element_at("places", s["source"])).alias("sources"),
        F.col("by_source.n").alias("counts"),
    )
    sums = rows.mapInArrow(_pair_sums, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    first = groups.select("lang", "source", F.col("place").alias("a"))
    second = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = first.join(second, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    def share(count: str, total: str):
        above = F.lit(UNIT).cast("decimal(10,0)") * (F.col(count) + 1).cast("decimal(20,0)")
        return F.call_function("div", above, (F.col(total) + F.col("distinct")).cast("decimal(20,0)")) + 1

    p = single.join(few(groups.drop("place")), ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"), share("all", "lang_total").alias("q")
    )
    value = F.expr("(p - q) * (p - q) div q")
    overused = p.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", value.alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(overused.select("*", rank).where(F.col("rank") <= top))
