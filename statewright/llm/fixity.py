"""Audit replicas of web archives with hash trees.

Each record of an archive file is hashed; ranges of offsets hash the digests of the
records that start in them, and so on up to one root for each file.  Two replicas compare
roots first and then only the children of nodes that differ, down to the records.

The first replica's offsets set the ranges of both: a record of the second lies in the range
that holds its place in the order of ids.  So a record that grew, went or came makes one
range differ, and not all that follow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statewright.session import materialize

RANGE_BYTES, FANOUT, LEVELS = 1 << 16, 16, 4


def response_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", body_column: str = "html") -> DataFrame:
    """``record_id, content``: WARC response records of stored pages; null parts are empty.

    Pages without an id are named after a hash of their address and body.
    """
    body = F.coalesce(F.col(body_column).cast("string"), F.lit(""))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"))
    unnamed = F.concat(F.lit("sha256-"), F.sha2(F.concat_ws("\n", F.col(url_column).cast("string"), body), 256))
    name = F.coalesce(F.col(id_column).cast("string"), unnamed)
    content = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), name,
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(F.col(url_column).cast("string"), F.lit("")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(head) + F.octet_length(body),
        F.lit("\r\n\r\n"), head, body, F.lit("\r\n\r\n"),
    )
    return pages.select(name.alias("record_id"), content.alias("content"))


def digests(records: DataFrame, files: int) -> DataFrame:
    """``file, record_id, offset, size, digest, copy`` of records laid into ``files`` archive files in the order of their ids.

    ``copy`` numbers equal records.
    """
    file = F.pmod(F.xxhash64("record_id"), F.lit(files))
    hashed = records.select(
        file.alias("file"), "record_id", F.octet_length("content").cast("long").alias("size"), F.sha2("content", 256).alias("digest")
    )
    before = Window.partitionBy("file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    copy = F.row_number().over(Window.partitionBy("file", "record_id", "digest").orderBy("size"))
    placed = hashed.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0))).withColumn("copy", copy)
    return materialize(records.sparkSession, placed.select("file", "record_id", "offset", "size", "digest", "copy"), "digests")


def in_ranges(ours: DataFrame, theirs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both replicas' ``digests`` with the ``node`` of their range, as the first one's offsets set it."""
    node = F.floor(F.col("offset") / RANGE_BYTES).alias("node")
    first = ours.groupBy("file", node).agg(F.min("record_id").alias("record_id")).withColumn("starts", F.lit(0))
    both = theirs.withColumn("starts", F.lit(1)).unionByName(first, allowMissingColumns=True)
    so_far = Window.partitionBy("file").orderBy("record_id", "starts").rowsBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("node", F.coalesce(F.max("node").over(so_far), F.lit(0))).where("starts = 1")
    # Records that share an id stay in the range of the first of them.
    mine = ours.withColumn("node", F.min(node).over(Window.partitionBy("file", "record_id")))
    return mine, materialize(ours.sparkSession, placed.select(*theirs.columns, "node"), "placed")


def _parent(nodes: DataFrame, key, *order: str) -> DataFrame:
    children = F.array_sort(F.collect_list(F.struct(*order, "digest")))
    joined = F.array_join(F.transform(children, lambda x: F.concat_ws(":", *(x[c].cast("string") for c in order), x["digest"])), ",")
    return nodes.groupBy("file", key.cast("long").alias("node")).agg(F.sha2(joined, 256).alias("digest"))


def tree(records: DataFrame) -> list[DataFrame]:
    """Levels of the hash tree of records in ranges, the ranges first and one root for each file last."""
    levels = [_parent(records, F.col("node"), "record_id")]
    for _ in range(LEVELS):
        levels.append(_parent(levels[-1], F.floor(F.col("node") / FANOUT), "node"))
    levels.append(_parent(levels[-1], F.lit(0), "node"))
    return [materialize(records.sparkSession, x, "tree") for x in levels]


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    both = a.join(b.withColumnRenamed("digest", "other"), ["file", "node"], "full")
    return both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("file", "node")


def descend(a: list[DataFrame], b: list[DataFrame]) -> list[DataFrame]:
    """``file, node`` of the nodes that differ at each level of two trees, from the roots down to the ranges."""
    found = [_differing(a[-1], b[-1])]
    for level in range(len(a) - 2, -1, -1):
        step = F.lit(0) if level == len(a) - 2 else F.floor(F.col("node") / FANOUT)
        below = found[-1].withColumnRenamed("node", "parent")
        children = [x[level].withColumn("parent", step.cast("long")).join(below, ["file", "parent"], "left_semi").drop("parent") for x in (a, b)]
        found.append(materialize(a[0].sparkSession, _differing(*children), "differing"))
    return found


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records that differ between two replicas, given the ``digests`` of both.

    Returns ``record_id, file, offset, size, fault`` with fault ``altered``, ``missing`` or
    ``extra`` (in the second replica).  A record that only moved, because one before it grew
    or went, has no fault.  Repeated records are told apart by their digest, equal ones counted.
    """
    ours, theirs = in_ranges(ours, theirs)
    bad = descend(tree(ours), tree(theirs))[-1]
    mine, other = (x.join(bad, ["file", "node"], "left_semi").drop("node") for x in (ours, theirs))
    same, names = ["file", "record_id", "digest", "copy"], ["file", "record_id"]
    left, right = mine.join(other.select(*same), same, "left_anti"), other.join(mine.select(*same), same, "left_anti")
    lost = left.join(right.select(*names), names, "left_semi").withColumn("fault", F.lit("altered"))
    gone = left.join(right.select(*names), names, "left_anti").withColumn("fault", F.lit("missing"))
    new = right.join(left.select(*names), names, "left_anti").withColumn("fault", F.lit("extra"))
    return lost.unionByName(gone).unionByName(new).select("record_id", "file", "offset", "size", "fault")
