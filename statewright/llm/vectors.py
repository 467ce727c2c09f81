"""Near-duplicate embeddings through an inverted multi-index.

Two codebooks, each for one half of the dimensions, span a grid of cells.  Every vector
lives in the cell of its nearest pair of centroids and visits further cells in the order of
their distance (multi-sequence traversal) until it has seen as many as the target recall
needs; the number is learned from the sample that the codebooks are fitted to.  Vectors that
meet in a cell are compared exactly, in blocks of bounded size, however full the cell is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statewright.operators.components import connected_components
from statewright.session import materialize

BLOCK = 2_000


class Index(NamedTuple):
    """Centroids of both halves and the number of cells to visit."""

    first: np.ndarray
    second: np.ndarray
    visits: int


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centroids = points[rng.choice(len(points), size, replace=len(points) < size)]
    for _ in range(rounds):
        own = _distances(points, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        n = np.bincount(own, minlength=size)
        centroids = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], points[rng.integers(len(points), size=size)])
    return centroids


def traverse(near: np.ndarray, far: np.ndarray, visits: int) -> list[int]:
    """Cells of the grid in the order of the sum of a point's distances to both centroids."""
    a, b, size = np.argsort(near, kind="stable"), np.argsort(far, kind="stable"), len(far)
    heap, seen, out = [(near[a[0]] + far[b[0]], 0, 0)], {(0, 0)}, []
    while heap and len(out) < visits:
        _, i, j = heapq.heappop(heap)
        out.append(int(a[i]) * size + int(b[j]))
        for k, m in ((i + 1, j), (i, j + 1)):
            if k < len(a) and m < size and (k, m) not in seen:
                seen.add((k, m))
                heapq.heappush(heap, (near[a[k]] + far[b[m]], k, m))
    return out


def fit(sample: np.ndarray, cells: int, threshold: float, recall: float) -> Index:
    """Fit codebooks to unit vectors and learn how many cells to visit.

    For the latter, sampled vectors are turned by random angles up to the threshold's; the
    visits suffice to find the share ``recall`` of them again.
    """
    rng, half = np.random.default_rng(7), sample.shape[1] // 2
    size = max(1, int(np.ceil(np.sqrt(cells))))
    books = _codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng)
    some = sample[rng.choice(len(sample), min(2_000, len(sample)), replace=False)]
    noise = rng.normal(size=some.shape)
    noise -= (noise * some).sum(1, keepdims=True) * some
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    cosine = rng.uniform(threshold, 1, (len(some), 1))
    turned = cosine * some + np.sqrt(1 - cosine**2) * noise
    home = [_distances(some[:, s], b).argmin(1) for s, b in ((slice(None, half), books[0]), (slice(half, None), books[1]))]
    near, far = _distances(turned[:, :half], books[0]), _distances(turned[:, half:], books[1])
    row = np.arange(len(some))
    own = near[row, home[0]] + far[row, home[1]]
    rank = np.array([(n[:, None] + f < o).sum() for n, f, o in zip(near, far, own)])
    return Index(*books, int(np.quantile(rank, recall, method="higher")) + 1)


def _unit(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    points = flat.reshape(len(column), -1)
    points = points / np.abs(points).max(1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links between the vectors that live in a cell and those that visit it: their number for
    each vector, and enough of them to keep all connected."""
    lives = np.array(table.column("lives").to_pylist(), bool)
    ids, n = table.column("id").to_numpy(), table.column("n").to_numpy()
    points = _unit(table.column("vector").combine_chunks())
    a, b = np.flatnonzero(~lives), np.flatnonzero(lives)
    linked = (points[a] @ points[b].T >= threshold) & (ids[a][:, None] < ids[b])
    to_a, to_b = linked @ n[b], n[a] @ linked
    use_a, use_b = np.flatnonzero(to_a), np.flatnonzero(to_b)
    linked = linked[np.ix_(use_a, use_b)]
    root = np.arange(len(use_b))
    while len(root):
        of_a = np.where(linked, root, len(root)).min(1)
        new = np.where(linked, of_a[:, None], len(root)).min(0)
        if (new == root).all():
            break
        root = new
    a, b = a[use_a], b[use_b]
    roots = ids[b[root]] if len(root) else ids[:0]
    of_a = ids[b[np.where(linked, root, len(root)).min(1)]] if len(root) else ids[:0]
    return pa.table(
        {
            "id": np.concatenate([ids[a], ids[b]]),
            "links": np.concatenate([to_a[use_a], to_b[use_b]]).astype(np.int64),
            "other": np.concatenate([of_a, roots]),
        }
    )


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample: int = 20_000,
    recall: float = 0.98,
) -> DataFrame:
    """``id_column``, ``n_links``, ``component_id`` and ``kept`` for every vector.

    Two vectors link if their cosine is ``threshold`` or more; ``n_links`` counts the others
    a vector links with, ``component_id`` is the smallest id reachable.  Vectors that are null,
    empty, zero or not finite link with nothing.  Equal vectors are compared once.  Vectors of
    another length than the commonest are compared with all of their own length.
    Codebooks are fitted to at most ``sample`` distinct vectors; all vectors are indexed.
    """
    spark = vectors.sparkSession
    value = F.col(vector_column)
    good = F.exists(value, lambda x: x != 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), value.alias("vector"), F.coalesce(good, F.lit(False)).alias("good"))
    rows = rows.withColumn("name", F.when(F.col("good"), F.sha2(F.to_json(F.struct("vector")), 256)))
    classes = rows.where("good").groupBy("name").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("vector").alias("vector"))
    classes = materialize(spark, classes, "vectors")
    lengths = classes.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length, count = lengths or (0, 0)
    chosen = classes.where(F.size("vector") == length).orderBy(F.xxhash64("id")).limit(sample).select("vector").toArrow()
    index = fit(_unit(chosen.column(0).combine_chunks()), int(4 * np.sqrt(count)), threshold, recall) if count else None

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells: list[list[int]] = [[-n] for n in batch.column("length").to_pylist()]
            usual = np.flatnonzero(batch.column("length").to_numpy() == length)
            if len(usual):
                points = _unit(batch.column("vector").take(pa.array(usual)))
                half = length // 2
                near, far = _distances(points[:, :half], index.first), _distances(points[:, half:], index.second)
                for i, n, f in zip(usual, near, far):
                    cells[i] = traverse(n, f, index.visits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])

    known = classes.select("id", "n", "vector", F.size("vector").alias("length"))
    placed = materialize(spark, known.mapInArrow(visit, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in known.schema) + ", cells array<bigint>"), "cells")
    homes = placed.withColumn("cell", F.col("cells")[0])
    visits = placed.withColumn("cell", F.explode("cells"))
    # Full cells are dealt into blocks, and each block of residents meets each block of visitors.
    blocks = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    sizes = blocks(homes, "homes").join(blocks(visits, "guests"), "cell")
    deal = lambda df, own, other: (
        df.join(sizes, "cell")
        .withColumn(own[:-1], F.pmod(F.xxhash64("id"), F.col(own)))
        .withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
    )
    meet = deal(homes, "homes", "guests").withColumn("lives", F.lit(True)).unionByName(
        deal(visits, "guests", "homes").withColumn("lives", F.lit(False))
    )

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, threshold)

    found = meet.select("cell", "home", "guest", "id", "n", "vector", "lives").groupBy("cell", "home", "guest")
    found = materialize(spark, found.applyInArrow(compare, "id long, links long, other long"), "links")
    number = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "other").toDF("id", "root")
    own = classes.select("name", "id", "n").join(number, "id", "left").join(groups, "id", "left")
    own = own.select("name", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(own, "name", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"),
    )
