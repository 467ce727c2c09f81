"""Totals over all records at every moment, from the changes of each.

A running total needs the changes of all records in one order.  They are first added up
per millisecond and then summed within each hour; the sums of whole hours, a small table,
give every hour what the hours before it leave behind.  No task holds more than one hour
of one key, whatever the size of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statewright.functions.time import MS_PER_DAY, MS_PER_HOUR, utc_day
from statewright.operators.state import Domain, versions

# Amounts are added as decimals, so that a total does not depend on the order of its parts.
AMOUNT = "decimal(28,6)"


def running_totals(changes: DataFrame, keys: list[str], time: str, amount: str) -> DataFrame:
    """Replace ``amount`` by its sum over the rows of the same ``keys`` up to and including ``time``.

    ``changes`` has one row for each ``keys`` and ``time`` (epoch milliseconds), none of them null.
    """
    part = [*keys, "_hour"]
    rows = changes.withColumn("_hour", F.floor(F.col(time) / MS_PER_HOUR))
    so_far = Window.partitionBy(*part).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*part).agg(F.sum(amount).alias("_sum")).select(*part, F.sum("_sum").over(earlier).alias("_carried"))
    total = F.col(amount) + F.coalesce("_carried", F.lit(0))
    within = rows.withColumn(amount, F.sum(amount).over(so_far))
    return within.join(hours, part).select(*[total.alias(c) if c == amount else F.col(c) for c in changes.columns])


def value_moves(dom: Domain, field: str) -> DataFrame:
    """``domain, ts, total``: by how much each event moves the sum of ``field`` over all records.

    Null, NaN and infinite values count as 0.  Other values must stay below 10^22.
    """
    finite = lambda c: F.coalesce(F.when(F.abs(c) < float("inf"), c), F.lit(0)).cast(AMOUNT)
    v = versions(dom, before=True, fields=[field])
    return v.select(F.lit(dom.name).alias("domain"), "ts", (finite(F.col(field)) - finite(F.col(field + "__before"))).alias("total"))


def daily_positions(moves: DataFrame, domains: list[str], first: Column, last: Column) -> DataFrame:
    """Closing, lowest and highest total of each of ``domains`` on every day from ``first`` to ``last``.

    Every day gets a move of nothing at its first instant, so that days without events have
    a row and the total with which a day opens counts towards its extremes.
    """
    days = moves.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, domains))).alias("domain"), F.sequence(first, last).alias("days"))
    openings = days.select("domain", F.explode("days").alias("day")).select(
        "domain", (F.unix_date("day").cast("long") * MS_PER_DAY).alias("ts"), F.lit(0).cast(AMOUNT).alias("total")
    )
    moments = moves.unionByName(openings).groupBy("domain", "ts").agg(F.sum("total").alias("total"))
    shown = lambda c: F.round(c, 2).cast("double")
    return (
        running_totals(moments, ["domain"], "ts", "total")
        .groupBy("domain", utc_day("ts").alias("day"))
        .agg(shown(F.max_by("total", "ts")).alias("closing"), shown(F.min("total")).alias("lowest"), shown(F.max("total")).alias("highest"))
        .where(F.col("day").between(first, last))
    )
