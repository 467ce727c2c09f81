"""Ordered scan of each key's rows, with hot keys split into chunks of rows.

Most of this package reduces to one computation: walk the rows of each record
in ``(ts, seq)`` order and carry values forward (the last non-null patch of
each field, the previous and next event, the position).  A window
``partitionBy(key).orderBy(ts, seq)`` does this, but it processes all rows of a
key in one task, and one record may carry a large share of a log.

``ordered_scan`` therefore splits keys that carry at least
``Skew.min_events`` rows into contiguous chunks of about
``Skew.chunk_events`` rows each and runs a parallel prefix scan.  Chunks are cut
at quantiles of the whole order, not of time alone, so a burst or a bulk load
within one millisecond is split too:

1. rows are hash-partitioned by ``(key, chunk)`` and scanned per chunk;
2. each chunk of a split key is summarised (row count, first and last order
   values, last non-null patch per field, first-row base value), which reads the
   rows of split keys alone and aggregates them before they move;
3. a small window over the summaries gives each chunk its carry-in: what the
   chunks before it leave behind and where the next chunk starts;
4. the carry-ins are joined back on ``(key, chunk)``; the scanned side is
   already partitioned and sorted on that key, so only the summaries move.

Keys below the threshold keep ``chunk = 0`` and never need a carry-in.  The
list of split keys is a table like any other, however many there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statewright.session import stored

_CONF = "spark.statewright.skew."
MOST_CHUNKS = 256
SAMPLES = 16  # sampled rows for each chunk
CHUNK = ["_hot", "_chunk"]  # which part of its key a row belongs to (``in_chunks``)


@dataclass(frozen=True)
class Skew:
    """When a key counts as hot and how finely it is split."""

    min_events: int = 200_000
    chunk_events: int = 50_000
    enabled: bool = True

    @staticmethod
    def from_session(spark: SparkSession) -> "Skew":
        """Read ``spark.statewright.skew.{minEvents,chunkEvents,enabled}``, else defaults."""
        d = Skew()
        conf = spark.conf
        return Skew(
            int(conf.get(_CONF + "minEvents", str(d.min_events))),
            int(conf.get(_CONF + "chunkEvents", str(d.chunk_events))),
            conf.get(_CONF + "enabled", "true").lower() == "true",
        )


@dataclass(frozen=True)
class Fill:
    """A value carried forward in key order.

    ``patch`` is the per-row value; the output is its last non-null value so
    far, or else ``base`` taken from the key's first row.
    """

    name: str
    patch: Column
    base: Column | None = None


def hot_keys(rows: DataFrame, key: str, order: list[str], skew: Skew) -> DataFrame | None:
    """Keys with at least ``skew.min_events`` rows and the cuts between their chunks.

    Returns ``key, _cuts``: a sorted array of ``order`` values; a row's chunk is the
    number of cuts at or before it (``in_chunks``).  The cuts are quantiles of a
    sample that a hash of the order values picks, so they do not depend on how rows
    are dealt out.  A key has at most ``MOST_CHUNKS`` chunks, which then grow with it.

    Keys are counted right away (a partial aggregate over one column), and the
    list is stored if any key is hot.  Returns None when splitting is switched off
    or no key is hot, so the common case plans a plain window and writes nothing.
    """
    if not skew.enabled:
        return None
    many = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= F.lit(skew.min_events))
    if many.isEmpty():
        return None
    size = F.greatest(F.lit(skew.chunk_events), F.ceil(F.col("_n") / F.lit(MOST_CHUNKS)))
    step = F.greatest(F.lit(1).cast("long"), F.floor(size / F.lit(SAMPLES)).cast("long"))
    picked = rows.join(many.select(key, step.alias("_step")), key).where(F.pmod(F.xxhash64(*order), F.col("_step")) == 0)
    found = picked.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*order))).alias("_s"))
    cuts = F.filter("_s", lambda _, i: i % SAMPLES == SAMPLES - 1)
    return stored(rows.sparkSession, found.select(key, cuts.alias("_cuts")), "hot-keys")


def in_chunks(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add ``_hot`` and ``_chunk`` (0 for keys that are not hot); later chunks have larger numbers."""
    order = [f.name for f in hot.schema["_cuts"].dataType.elementType.fields]
    at = F.struct(*order)
    before = F.size(F.filter("_cuts", lambda cut: cut <= at))
    chunk = F.when(F.col("_cuts").isNotNull(), before).otherwise(F.lit(0))
    return rows.join(hot, key, "left").select(*rows.columns, F.col("_cuts").isNotNull().alias("_hot"), chunk.alias("_chunk"))


def staged(rows: DataFrame, skew: Skew, name: str = "scan-input") -> DataFrame:
    """Store a derived input before a split scan (see ``session.stored``).

    A split scan reads its input for hot-key counts, rows and chunk
    summaries; storing a derived input first computes it once.  Without
    splitting the input is read once and passes through unchanged.
    """
    return stored(rows.sparkSession, rows, name) if skew.enabled else rows


def ordered_scan(
    rows: DataFrame,
    key: str,
    order: list[str],
    fills: list[Fill] = (),
    hot: DataFrame | None = None,
    *,
    before: bool = False,
    position: str = "_pos",
    neighbours: tuple[str, ...] = (),
) -> DataFrame:
    """Scan each key's rows in ``order`` and carry values forward.

    Adds, per row: ``position`` (1-based place in the key's order),
    ``prev_<c>`` and ``next_<c>`` for each column ``c`` in ``neighbours`` (null
    at the ends; the order columns must identify a row within its key), each fill's value after the row under its name and, with
    ``before``, its value before the row as ``<name>__before`` (null on the
    key's first row).  ``hot`` is the output of ``hot_keys`` for a prefix of ``order``, or None.
    Rows may have the columns of ``in_chunks`` already; then they must be dealt out by key and chunk.
    """
    fills = list(fills)
    tmp = {}
    for i, f in enumerate(fills):
        tmp[f"_p{i}"] = f.patch
        if f.base is not None:
            tmp[f"_b{i}"] = f.base
    x = rows.select("*", *[c.alias(n) for n, c in tmp.items()])

    split = hot is not None
    part = [key, *CHUNK] if split else [key]
    # A window alone plans its own exchange.  Rows that come in chunks are dealt out already.
    if split and "_chunk" not in rows.columns:
        x = in_chunks(x, key, hot).repartition(*part)
    w = Window.partitionBy(*part).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prv = w.rowsBetween(Window.unboundedPreceding, -1)
    extra = [c for c in neighbours if c not in order]
    win = [
        F.row_number().over(w).alias("_rn"),
        F.lead(F.lit(True)).over(w).alias("_more"),
    ]
    for c in neighbours:
        win += [F.lag(c).over(w).alias(f"_lag_{c}"), F.lead(c).over(w).alias(f"_lead_{c}")]
    for i, _ in enumerate(fills):
        win.append(F.last(f"_p{i}", True).over(run).alias(f"_r{i}"))
        if fills[i].base is not None:
            win.append(F.first(f"_b{i}").over(run).alias(f"_f{i}"))
        if before:
            win.append(F.last(f"_p{i}", True).over(prv).alias(f"_q{i}"))
    scanned = x.select("*", *win)

    if split:
        at, ends = F.struct(*order), F.struct(*order, *extra)
        summary = x.where("_hot").groupBy(*part).agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by(ends, at).alias("_first"),
            F.max_by(ends, at).alias("_last"),
            *[F.max_by(f"_p{i}", F.when(F.col(f"_p{i}").isNotNull(), at)).alias(f"_l{i}") for i in range(len(fills))],
            *[F.min_by(f"_b{i}", at).alias(f"_fb{i}") for i, f in enumerate(fills) if f.base is not None],
        )
        cw = Window.partitionBy(key).orderBy("_chunk")
        cprev = cw.rowsBetween(Window.unboundedPreceding, -1)
        carry = summary.select(
            *part,
            F.coalesce(F.sum("_n").over(cprev), F.lit(0)).alias("_before_n"),
            F.lag("_last").over(cw).alias("_prev_last"),
            F.lead("_first").over(cw).alias("_next_first"),
            *[F.last(f"_l{i}", True).over(cprev).alias(f"_c{i}") for i in range(len(fills))],
            *[F.first(f"_fb{i}").over(cw).alias(f"_kb{i}") for i, f in enumerate(fills) if f.base is not None],
        )
        y = scanned.join(carry, on=part, how="left")
        pos = F.col("_rn") + F.coalesce(F.col("_before_n"), F.lit(0))
        out = {position: pos}
        for c in neighbours:
            out[f"prev_{c}"] = F.when(F.col("_rn") == 1, F.col("_prev_last").getField(c)).otherwise(F.col(f"_lag_{c}"))
            out[f"next_{c}"] = F.when(F.col("_more").isNull(), F.col("_next_first").getField(c)).otherwise(
                F.col(f"_lead_{c}")
            )
        for i, f in enumerate(fills):
            tail = [F.col(f"_c{i}")]
            if f.base is not None:
                tail.append(F.when(F.col("_hot"), F.col(f"_kb{i}")).otherwise(F.col(f"_f{i}")))
            out[f.name] = F.coalesce(F.col(f"_r{i}"), *tail)
            if before:
                out[f.name + "__before"] = F.when(pos == 1, F.lit(None)).otherwise(
                    F.coalesce(F.col(f"_q{i}"), *tail)
                )
    else:
        y = scanned
        pos = F.col("_rn")
        out = {position: pos.cast("long")}
        for c in neighbours:
            out[f"prev_{c}"] = F.col(f"_lag_{c}")
            out[f"next_{c}"] = F.col(f"_lead_{c}")
        for i, f in enumerate(fills):
            tail = [F.col(f"_f{i}")] if f.base is not None else []
            out[f.name] = F.coalesce(F.col(f"_r{i}"), *tail)
            if before:
                out[f.name + "__before"] = F.when(pos == 1, F.lit(None)).otherwise(
                    F.coalesce(F.col(f"_q{i}"), *tail)
                )
    keep = [c for c in rows.columns if c not in CHUNK]
    return y.select(*keep, *[c.alias(n) for n, c in out.items()])
