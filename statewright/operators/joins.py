"""Joins between record types: current state, same-start versions, overlapping versions.

Parents (accounts) hold the business key of a child (``card_id`` or
``savings_account_id``) in their state; children carry their own key.  All
joins are equi-joins on that key; ``""`` and null never match.

``overlap_pairs`` pairs parent and child versions whose validity intervals
overlap without comparing every version of one key with every other.  For
one parent record P and one child record C sharing a key, both version lists
tile time, so each overlapping pair starts either where the child version
starts (the parent version then in force pairs with it) or where the parent
version starts (the child version then in force pairs with it).  Both
lookups are one forward-filling ordered scan over the union of P's and C's
versions, keyed by ``(P, C)``.  Rows are replicated only across the records
that share a key (an account and its card), never across versions, and a hot
``(P, C)`` stream is split into time chunks by the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statewright.operators.scan import Fill, Skew, hot_keys, ordered_scan, staged


def prefixed(df: DataFrame, prefix: str, id_name: str, cols: list[str]) -> DataFrame:
    """Rename ``id`` to ``id_name`` and every other column to ``prefix + name``."""
    return df.select(F.col("id").alias(id_name), *[F.col(c).alias(prefix + c) for c in cols])


def linkable(c: Column) -> Column:
    """A key value that can match: non-null and non-empty."""
    return c.isNotNull() & (c != "")


def link_join(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str, how: str = "inner") -> DataFrame:
    """Join parent rows to child rows whose key equals the parent's link."""
    p = parent.where(linkable(F.col(parent_key))) if how == "inner" else parent
    c = child.where(linkable(F.col(child_key)))
    return p.join(c, (F.col(parent_key) == F.col(child_key)) & linkable(F.col(parent_key)), how)


def same_start_pairs(parent_v: DataFrame, child_v: DataFrame, key: str) -> DataFrame:
    """Parent and child versions holding the same key and starting in the same second.

    Inputs: versions with ``id, seq, <key>, eff_from, eff_to``.  The join key
    is ``(key, eff_from)``, so even a hot key spreads over its seconds.
    """
    p = parent_v.where(linkable(F.col(key))).select(
        F.col("id").alias("p_id"), F.col("seq").alias("p_seq"), F.col(key).alias("_k"), F.col("eff_from").alias("_s"),
        F.col("eff_to").alias("p_eff_to"),
    )
    c = child_v.where(linkable(F.col(key))).select(
        F.col("id").alias("c_id"), F.col("seq").alias("c_seq"), F.col(key).alias("_k"), F.col("eff_from").alias("_s"),
        F.col("eff_to").alias("c_eff_to"),
    )
    return p.join(c, ["_k", "_s"]).select(
        "p_id", "p_seq", "c_id", "c_seq", F.col("_k").alias(key), F.col("_s").alias("eff_from"), "p_eff_to", "c_eff_to"
    )


def overlap_pairs(parent_v: DataFrame, child_v: DataFrame, key: str, skew: Skew) -> DataFrame:
    """Parent and child versions holding the same non-empty key whose intervals overlap.

    Inputs: versions with ``id, seq, ts, <key>, eff_from, eff_to``.  Returns
    ``p_id, p_seq, c_id, c_seq, <key>, valid_from, valid_to`` where the
    interval is the intersection; zero-length versions never pair.
    """
    def side(v: DataFrame, kind: int) -> DataFrame:
        return v.where(linkable(F.col(key))).select(
            F.col("id").alias("rec"),
            F.col(key).alias("_k"),
            F.lit(kind).alias("_kind"),
            F.unix_seconds("eff_from").alias("_t"),
            "ts",
            "seq",
            "eff_from",
            "eff_to",
        )

    p = side(parent_v, 0)
    c = side(child_v, 1)
    p_recs = p.select("_k", F.col("rec").alias("_p")).distinct()
    c_recs = c.select("_k", F.col("rec").alias("_c")).distinct()
    # Each parent version once per child record of its key, and vice versa.
    p_rows = p.join(c_recs, "_k").withColumnRenamed("rec", "_p")
    c_rows = c.join(p_recs, "_k").withColumnRenamed("rec", "_c")
    u = staged(p_rows.unionByName(c_rows).withColumn("_pair", F.struct("_p", "_c")), skew, "overlap")
    version = F.struct("seq", "eff_from", "eff_to")
    fills = [
        Fill("_pv", F.when(F.col("_kind") == 0, version)),
        Fill("_cv", F.when(F.col("_kind") == 1, version)),
    ]
    hot = hot_keys(u.select("_pair", "_t", "_kind", "ts", "seq"), "_pair", ["_t", "_kind", "ts", "seq"], skew)
    s = ordered_scan(u, "_pair", ["_t", "_kind", "ts", "seq"], fills, hot)
    # A child row pairs with the parent version in force at its start; a parent
    # row pairs with the child version in force at its start if that began earlier.
    at_child = (F.col("_kind") == 1) & F.col("_pv").isNotNull()
    at_parent = (F.col("_kind") == 0) & F.col("_cv").isNotNull() & (F.col("_cv.eff_from") < F.col("eff_from"))
    pv = F.when(F.col("_kind") == 1, F.col("_pv")).otherwise(version)
    cv = F.when(F.col("_kind") == 0, F.col("_cv")).otherwise(version)
    pairs = s.where(at_child | at_parent).select(
        F.col("_p").alias("p_id"),
        F.col("_c").alias("c_id"),
        F.col("_k").alias(key),
        pv.alias("_a"),
        cv.alias("_b"),
    )
    lo = F.greatest(F.col("_a.eff_from"), F.col("_b.eff_from"))
    hi = F.least(F.col("_a.eff_to"), F.col("_b.eff_to"))
    return pairs.where(lo < hi).select(
        "p_id",
        F.col("_a.seq").alias("p_seq"),
        "c_id",
        F.col("_b.seq").alias("c_seq"),
        key,
        lo.alias("valid_from"),
        hi.alias("valid_to"),
    )
