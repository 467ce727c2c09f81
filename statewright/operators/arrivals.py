"""Late arrivals: how many later events of its record overtook each event.

Event ``i`` is overtaken by event ``j`` when ``j`` comes after ``i`` in the
record's ``(ts, seq)`` order but arrived strictly earlier.  The count per
event is a two-dimensional dominance count, which must not become a pairwise
comparison inside a busy record.  With ``pos`` the place in record order,
``r`` the number of the record's events that arrived strictly earlier, and
both cut into blocks of ``G`` events (``pb = (pos-1) // G``, ``rb = r // G``),
the count of ``j`` with ``pos_j > pos_i`` and ``r_j < r_i`` splits into:

* ``A``: ``j`` in the same arrival block, counted inside each
  ``(record, rb)`` group (at most ``G`` events);
* ``C``: ``j`` in an earlier arrival block but the same position block,
  counted inside each ``(record, pb)`` group (at most ``G`` events);
* ``B``: ``j`` in a later position block and an earlier arrival block, read
  from cumulative counts over the grid of blocks, which exists only for
  records with more than ``G`` events.

The in-group counts run in Arrow batches (``mapInArrow``) over groups of
bounded size with a sort-based count, many small groups at a time, so no task
holds more than ``G`` events of a record and a batch; everything else is
grouping, windows over block counts and equi-joins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from statewright.functions.time import utc_day
from statewright.operators.scan import Fill, Skew, hot_keys, in_chunks, ordered_scan, staged

# The grouped count below runs in Python workers; shipping this module's
# functions by value lets workers run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def later_smaller(keys: np.ndarray) -> np.ndarray:
    """For each position, how many later positions hold a strictly smaller key.

    Works block by block from the end: a block's elements are compared with
    each other directly and with the sorted keys of all later blocks by binary
    search, so the cost is about ``n log n`` plus ``n * block``.
    """
    n = len(keys)
    out = np.zeros(n, dtype=np.int64)
    block = 1024
    tail = np.empty(0, dtype=keys.dtype)
    for start in range(((n - 1) // block) * block if n else 0, -1, -block):
        blk = keys[start:start + block]
        m = len(blk)
        within = (blk[None, :] < blk[:, None]) & (np.arange(m)[None, :] > np.arange(m)[:, None])
        out[start:start + m] = within.sum(axis=1) + np.searchsorted(tail, blk, side="left")
        tail = np.sort(np.concatenate([tail, blk]), kind="mergesort")
    return out


def _count_in_groups(rows: DataFrame, group: list[str], key: str, name: str) -> DataFrame:
    """Add ``name``, the count of later rows (by ``pos``) with a smaller ``key`` inside each group.

    Groups follow each other in the Arrow batches and are counted many at a time, because
    most records have few events.  A group that may go on in the next batch waits for it.
    """

    def counted(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = table[key].to_numpy()
        # Keys of later groups are made larger than all keys before them, so they never count.
        keys = keys + np.cumsum(table["_new"].to_numpy().astype(np.int64)) * (keys.max(initial=0) + 1)
        yield from table.drop_columns(["_new"]).append_column(name, pa.array(later_smaller(keys))).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            starts = np.flatnonzero(batch["_new"].to_numpy(zero_copy_only=False))
            if len(starts):
                waiting.append(batch.slice(0, starts[-1]))
                yield from counted(pa.Table.from_batches(waiting))
                waiting = [batch.slice(starts[-1])]
            else:
                waiting.append(batch)
        if waiting:
            yield from counted(pa.Table.from_batches(waiting))

    # The window deals the rows out by group and sorts them.
    first = F.row_number().over(Window.partitionBy(*group).orderBy("pos")) == 1
    schema = T.StructType([*rows.schema.fields, T.StructField(name, T.LongType())])
    return rows.withColumn("_new", first).mapInArrow(count, schema)


def arrival_ranks(events: DataFrame, domain: str, skew: Skew) -> DataFrame:
    """Distinct events with ``pos`` (record order) and ``r`` (events of the record that arrived earlier).

    Two ordered scans by arrival give ``r`` with ties counted once: the
    position of the first event sharing the arrival instant, minus one.
    """
    ev = events.select(
        F.lit(domain).alias("domain"), "id", "seq", "ts", "ingested_at", F.unix_micros("ingested_at").alias("ing")
    )
    ev = staged(ev, skew, "late-records")
    hot = hot_keys(ev.select("id", "ts", "seq"), "id", ["ts", "seq"], skew)
    by_order = ordered_scan(ev, "id", ["ts", "seq"], hot=hot, position="pos")
    hot_arrival = hot_keys(ev.select("id", "ing", "seq"), "id", ["ing", "seq"], skew)
    by_arrival = staged(
        ordered_scan(by_order, "id", ["ing", "seq"], hot=hot_arrival, position="_apos", neighbours=("ing",)),
        skew,
        "arrival-order",
    )
    starts = F.when(F.col("prev_ing").isNull() | (F.col("prev_ing") != F.col("ing")), F.col("_apos"))
    ranked = ordered_scan(
        by_arrival.withColumn("_start", starts).drop("prev_ing", "next_ing"),
        "id",
        ["ing", "seq"],
        [Fill("_tie_start", F.col("_start"))],
        hot_arrival,
    )
    return ranked.select("domain", "id", "seq", "ts", "ingested_at", "pos", (F.col("_tie_start") - 1).alias("r"))


def overtaken(ranked: DataFrame, skew: Skew) -> DataFrame:
    """Per event, the number of later events of its record that arrived earlier.

    Blocks hold ``skew.chunk_events`` events.
    """
    block = skew.chunk_events
    g = F.lit(block)
    x = staged(
        ranked.withColumn("pb", F.floor((F.col("pos") - 1) / g)).withColumn("rb", F.floor(F.col("r") / g)),
        skew,
        "arrival-blocks",
    )
    counted = _count_in_groups(x, ["domain", "id", "rb"], "r", "_a")
    counted = _count_in_groups(counted, ["domain", "id", "pb"], "rb", "_c")
    # Grid of block counts, only for records spanning more than one block.
    n = x.groupBy("domain", "id").agg(F.count(F.lit(1)).alias("_n"))
    big = n.where(F.col("_n") > block).select(
        "domain", "id", (F.floor((F.col("_n") - 1) / g) + 1).alias("_nb")
    )
    cells = big.select(
        "domain", "id", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("pb"), "_nb"
    ).select("domain", "id", "pb", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("rb"))
    counts = x.join(big.select("domain", "id"), ["domain", "id"], "left_semi").groupBy("domain", "id", "pb", "rb").agg(
        F.count(F.lit(1)).alias("_m")
    )
    grid = cells.join(counts, ["domain", "id", "pb", "rb"], "left").fillna(0, ["_m"])
    later_pb = Window.partitionBy("domain", "id", "rb").orderBy(F.col("pb").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    grid = grid.withColumn("_s", F.coalesce(F.sum("_m").over(later_pb), F.lit(0)))
    earlier_rb = Window.partitionBy("domain", "id", "pb").orderBy("rb").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("_b", F.coalesce(F.sum("_s").over(earlier_rb), F.lit(0))).select(
        "domain", "id", "pb", "rb", "_b"
    )
    out = (
        counted.join(grid, ["domain", "id", "pb", "rb"], "left")
        .withColumn("overtaken", F.col("_a") + F.col("_c") + F.coalesce(F.col("_b"), F.lit(0)))
    )
    return out.where(F.col("overtaken") > 0).select(
        "domain",
        "seq",
        "id",
        "ts",
        "ingested_at",
        F.col("overtaken").cast("long").alias("overtaken"),
        (F.floor(F.unix_micros("ingested_at") / 1000).cast("long") - F.col("ts")).alias("delay_ms"),
    )


def mark_overtaken(events: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Each event's ``id, seq, ts, delay_ms`` and whether a later event of its record arrived earlier.

    A running minimum of arrivals from the record's end answers that.  Records
    in ``hot`` run in chunks, each continuing from the minima of the chunks after it.
    """
    x = events.select("id", "seq", "ts", "ingested_at")
    if hot is None:
        x = x.withColumn("_chunk", F.lit(0))
    else:
        x = in_chunks(x, "id", hot)
    back = Window.partitionBy("id", "_chunk") if hot is not None else Window.partitionBy("id")
    back = back.orderBy(F.col("ts").desc(), F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_later", F.min("ingested_at").over(back))
    if hot is not None:
        after = Window.partitionBy("id").orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
        minima = x.join(hot, "id", "left_semi").groupBy("id", "_chunk").agg(F.min("ingested_at").alias("_first"))
        minima = minima.select("id", "_chunk", F.min("_first").over(after).alias("_after"))
        x = x.join(minima, ["id", "_chunk"], "left").withColumn("_later", F.least("_later", "_after"))
    delay = F.floor(F.unix_micros("ingested_at") / 1000).cast("long") - F.col("ts")
    return x.select("id", "seq", "ts", delay.alias("delay_ms"), F.coalesce(F.col("_later") < F.col("ingested_at"), F.lit(False)).alias("overtaken"))


def daily_delays(marked: DataFrame, domain: str) -> DataFrame:
    """Per day of ``ts``: events, overtaken events and the exact median delay of those.

    Equal delays are counted before the shuffle; the median is read from their
    running count, so no day's delays are held in memory.
    """
    per = marked.groupBy(utc_day("ts").alias("day"), F.when(F.col("overtaken"), F.col("delay_ms")).alias("_d")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    late = F.when(F.col("_d").isNotNull(), F.col("_n"))
    day = Window.partitionBy("day")
    up_to = day.orderBy(F.col("_d").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per = per.select("*", F.sum(late).over(up_to).alias("_upto"), F.sum(late).over(day).alias("_all"))

    # The middle places of n sorted delays are ceil(n / 2) and floor(n / 2) + 1.
    lower = F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col("_d")))
    upper = F.min(F.when(2 * F.col("_upto") > F.col("_all"), F.col("_d")))
    return per.groupBy(F.lit(domain).alias("domain"), "day").agg(
        F.sum("_n").cast("long").alias("events"),
        F.coalesce(F.sum(late), F.lit(0)).cast("long").alias("overtaken"),
        ((lower + upper) / 2).cast("double").alias("median_delay_ms"),
    )
