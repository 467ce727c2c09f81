"""Interleave sources by target weight, never a whole block ahead or behind.

A source's documents are dealt into blocks.  A source with share ``s`` of the weights
releases its block ``k`` at slot ``floor((k - 1) / s)`` and must place it by
``ceil(k / s)``; each slot takes the released block with the earliest deadline.  This is
Pfair scheduling: after every slot each source has had its share of the slots, give or
take less than one block.  Shares are never rounded, so this holds however long the mix is.

All steps are DataFrame operations.  One task finds how far each source is at the start of
every period of slots, and the periods are then filled side by side.  That work grows with
sources times blocks, not with documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statewright.session import materialize

EDGE = 1e-6  # of a slot; times this close to a whole slot count as whole, as division is not exact


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """``source, number, slot, full``: the slot of each block until some source has no full block left, and a little longer.

    ``sources`` has ``source, share, full``: shares that add up to one, and numbers of full
    blocks.  Periods have ``slots`` slots.
    """
    end = F.ceil(F.min((F.col("full") + 1) / F.col("share"))).cast("long")
    listed = sources.agg(F.array_sort(F.collect_list(F.struct("source", "share", "full"))).alias("all"), end.alias("end"))
    none = F.array().cast("array<struct<index: int, number: bigint>>")

    def fill(state: Column, slot: Column) -> Column:
        def deadline(had: Column, index: Column) -> Column:
            share = F.get("all", index)["share"]
            due = F.ceil((had + 1) / share - EDGE).cast("long")
            return F.when(had / share + EDGE < slot + 1, F.struct(due.alias("due"), index.alias("index")))

        def take(best: Column) -> Column:
            block = F.struct(best.alias("index"), F.get(state["had"], best).alias("number"))
            had = F.transform(state["had"], lambda n, i: n + (i == best).cast("long"))
            return F.struct(had.alias("had"), F.concat(state["taken"], F.array(block)).alias("taken"))

        # A lambda's argument is computed once, an expression at every use.
        return F.get(F.transform(F.array(F.array_min(F.transform(state["had"], deadline))["index"]), take), F.lit(0))

    def run(had: Column, period: Column) -> Column:
        own = F.sequence(period * slots, F.least((period + 1) * slots, F.col("end")) - 1)
        return F.aggregate(own, F.struct(had.alias("had"), none.alias("taken")), fill)

    def note(state: Column, period: Column) -> Column:
        return F.struct(run(state["had"], period)["had"].alias("had"), F.concat(state["starts"], F.array(state["had"])).alias("starts"))

    start = F.struct(F.transform("all", lambda _: F.lit(0).cast("long")).alias("had"), F.array().cast("array<array<bigint>>").alias("starts"))
    periods = F.sequence(F.lit(0).cast("long"), F.expr(f"(end - 1) div {slots}"))
    starts = listed.where("end > 0").withColumn("starts", F.aggregate(periods, start, note)["starts"])
    starts = starts.select("all", "end", F.posexplode("starts").alias("period", "had")).withColumn("period", F.col("period").cast("long"))
    filled = starts.repartition("period").withColumn("taken", run(F.col("had"), F.col("period"))["taken"])
    rows = filled.select("all", "period", F.posexplode("taken").alias("at", "block"))
    own = F.get("all", F.col("block.index"))
    return rows.select(own["source"].alias("source"), "block.number", (F.col("period") * slots + F.col("at")).alias("slot"), own["full"].alias("full"))


def tempered_weights(docs: DataFrame, source_column: str = "source", power: float = 0.7) -> DataFrame:
    """``source, weight``: sizes raised to a power below one, so that small sources are heard more than they are large."""
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return sizes.select("source", F.pow("n", F.lit(power)).alias("weight"))


def interleave(
    docs: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    block: int = 16,
    slots: int = 1000,
    bucket_rows: int = 5_000,
) -> DataFrame:
    """``docs`` with their ``position`` in the mix and whether it is still ``on_target``.

    ``weights`` has ``source, weight``; a null source is one like any other.  Every document
    is placed once; within a source the order is that of a hash.  Blocks hold ``block``
    documents.  Positions rise without gaps until the first source runs dry; from there on
    ``on_target`` is false, and the blocks left follow in the order of their deadlines.
    Documents of sources without a positive weight have no position.

    A source is ranked in buckets of about ``bucket_rows`` documents, so that no task gets a
    large source whole.  The schedule is filled in periods of ``slots`` blocks.
    """
    buckets = 1 + docs.count() // bucket_rows
    # Names without nulls let one shuffle serve both the ranking and the joins.
    name = lambda source: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("none"))
    order = F.xxhash64(F.col(source_column), F.col(id_column))
    mixed = docs.select(F.struct("*").alias("doc"), name(source_column).alias("source"), order.alias("order"), F.col(id_column).alias("id"))
    mixed = mixed.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    sizes = mixed.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = materialize(docs.sparkSession, sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "sizes")

    wanted = weights.where("weight > 0").select(name("source").alias("source"), F.col("weight").cast("double").alias("weight"))
    shares = wanted.join(F.broadcast(wanted.agg(F.sum("weight").alias("total")))).selectExpr("source", "weight / total as share")
    full = sizes.groupBy("source").agg(F.expr(f"sum(n) div {block}").alias("full"))
    shares = shares.join(full, "source", "left").select("source", "share", F.coalesce("full", F.lit(0)).alias("full"))
    plan = materialize(docs.sparkSession, schedule(shares, slots), "schedule")
    dry = plan.where("number >= full").agg(F.min("slot")).first()[0] or 0

    # Each block once, in the bucket of its first document.
    begun = F.expr(f"explode(sequence((before + {block - 1}) div {block}, (before + n + {block - 1}) div {block}))")
    blocks = sizes.select("source", begun.alias("number"), F.expr(f"(before + n + {block - 1}) div {block}").alias("end")).where("number < end")
    blocks = blocks.join(shares.select("source", "share"), "source").join(plan.where(F.col("slot") < dry).drop("full"), ["source", "number"], "left")
    late = blocks.where("slot is null").withColumn("due", (F.col("number") + 1) / F.col("share"))
    late = late.withColumn("range", F.floor(F.col("due") / slots))
    ranges = late.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    ranges = ranges.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n") + dry).alias("first"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("due", "source")) - 1
    late = late.withColumn("place", place).join(ranges, "range").select("source", "number", (F.col("first") + F.col("place")).alias("slot"))
    placed = blocks.where("slot is not null").select("source", "number", "slot").unionAll(late)

    touched = F.expr(f"explode(sequence(before div {block}, (before + n - 1) div {block}))")
    slots_of = sizes.select("source", "bucket", touched.alias("number")).join(placed, ["source", "number"]).groupBy("source", "bucket")
    slots_of = slots_of.agg(F.array_sort(F.collect_list(F.struct("number", "slot")))["slot"].alias("at"))
    starts = sizes.select("source", "bucket", "before").join(slots_of, ["source", "bucket"], "left")
    within = Window.partitionBy("source", "bucket").orderBy("order", "id")
    ranked = mixed.withColumn("row", F.row_number().over(within) - 1).join(starts, ["source", "bucket"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("row"))
    slot = F.get("at", F.expr(f"cast(rank div {block} - before div {block} as int)"))
    ranked = ranked.withColumn("position", slot * block + F.expr(f"rank % {block}"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("position", "on_target")]
    return ranked.select(*kept, "position", (F.col("position") < dry * block).alias("on_target"))
