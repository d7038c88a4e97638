"""Nearest neighbours by a forest of random-projection trees.

Trees are fitted to a bounded sample; every vector is then filed under one leaf
of each tree.  A query opens leaves of all trees through one shared priority
queue, those on its own side of the closest splits first, and the vectors it
meets are ranked by exact distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quarry.llm.shared import hashed_sample, staged

TREES = 4
#: Vectors that the trees are fitted to and tuned with, at most.
SAMPLE = 20_000
#: Vectors of the sample that a leaf keeps.
LEAF = 200
#: Recall that the number of opened leaves is tuned for, on the sample.
RECALL = 0.97
#: Stored vectors that a task compares with queries at once.
BLOCK = 4_096
#: Queries that a task holds at once, about, and those of them that it multiplies with stored vectors in one step.
ASKED, STEP = 16_384, 256


class Tree(NamedTuple):
    """Splits of a binary tree; the children of split ``k`` are ``children[k]``, negative numbers being leaves."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaves: int


def grow(vectors: np.ndarray, rng: np.random.Generator, leaf: int = LEAF) -> Tree:
    """Split by the hyperplane between two random vectors, moved to the median, until leaves are small."""
    normals, offsets, children = [], [], []
    leaves = 0

    def split(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf:
            a, b = vectors[rng.choice(rows, 2, replace=False)]
            side = vectors[rows] @ (a - b)
            middle = np.median(side)
            left = side < middle
            if 0 < left.sum() < len(rows) and np.linalg.norm(a - b) > 0:
                k = len(normals)
                length = np.linalg.norm(a - b)
                normals.append((a - b) / length)
                offsets.append(middle / length)
                children.append((0, 0))
                children[k] = split(rows[left]), split(rows[~left])
                return k
        leaves += 1
        return -leaves

    top = split(np.arange(len(vectors)))
    if not normals:  # one leaf: a split that sends all vectors to it
        return Tree(np.zeros((1, vectors.shape[1])), np.zeros(1), np.array([(top, top)]), 1)
    return Tree(np.array(normals), np.array(offsets), np.array(children), leaves)


def filed(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector."""
    at = np.zeros(len(vectors), np.int64)
    while (going := np.flatnonzero(at >= 0)).size:
        k = at[going]
        right = np.einsum("ij,ij->i", vectors[going], tree.normals[k]) >= tree.offsets[k]
        at[going] = tree.children[k, right.astype(int)]
    return -at - 1


def opened(trees: list[Tree], vector: np.ndarray, most: int) -> list[tuple[int, int]]:
    """The ``most`` leaves, as tree and leaf, that a shared priority queue reaches first."""
    margins = [tree.normals @ vector - tree.offsets for tree in trees]
    queue = [(-math.inf, t, 0) for t in range(len(trees))]
    found = []
    while queue and len(found) < most:
        far, t, node = heapq.heappop(queue)
        if node < 0:
            found.append((t, -node - 1))
            continue
        margin = margins[t][node]
        left, right = trees[t].children[node].tolist()
        heapq.heappush(queue, (max(far, margin), t, left))
        if right != left:
            heapq.heappush(queue, (max(far, -margin), t, right))
    return found


def tuned(trees: list[Tree], vectors: np.ndarray, neighbours: int, queries: int = 100) -> int:
    """How many leaves to open for the wanted recall, measured against brute force on the sample."""
    places = [filed(t, vectors) for t in trees]
    total = sum(t.leaves for t in trees)
    needed = []
    for q in range(min(queries, len(vectors))):
        gap = ((vectors - vectors[q]) ** 2).sum(axis=1)
        gap[q] = np.inf
        nearest = np.argpartition(gap, min(neighbours, len(gap) - 1))[:neighbours]
        turn = {leaf: k + 1 for k, leaf in enumerate(opened(trees, vectors[q], total))}
        needed += [min(turn[t, places[t][x]] for t in range(len(trees))) for x in nearest.tolist()]
    return int(np.quantile(needed, RECALL, method="higher")) if needed else total


def usable(vector: str) -> F.Column:
    """Whether a vector has only finite components, not all of them zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors as rows of doubles; vectors of different lengths can't be compared and raise an error."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(lengths) > 1:
        raise ValueError(f"vectors have different lengths: {lengths.tolist()}")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _placed(trees: list[Tree], most: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, vector) with the leaf of each tree, or with the leaves that a query opens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column(1))
            if most is None:
                leaves = np.stack([filed(t, vectors) * len(trees) + k for k, t in enumerate(trees)], axis=1).tolist()
            else:
                leaves = [[leaf * len(trees) + t for t, leaf in opened(trees, v, most)] for v in vectors]
            yield pa.record_batch([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], ["id", "vector", "leaves"])

    return run


def _closest(names: np.ndarray, left: np.ndarray, ids: np.ndarray, right: np.ndarray, neighbours: int) -> tuple[np.ndarray, ...]:
    """Query, id and distance of the nearest vectors of each query, ties going to the smaller id.

    ``ids`` are sorted; of an id with several vectors, the nearest counts.
    """
    a, b = (left**2).sum(axis=1)[:, None], (right**2).sum(axis=1)
    gap = a + b - 2 * left @ right.T
    gap[names[:, None] == ids] = np.inf
    firsts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    best = gap if len(firsts) == len(ids) else np.minimum.reduceat(gap, firsts, axis=1)
    few = min(neighbours, len(firsts))
    last = np.partition(best, few - 1, axis=1)[:, few - 1 : few]
    # the matrix product rounds: whatever could be among the nearest is measured exactly
    slack = 8 * (left.shape[1] + 4) * np.finfo(float).eps * (a + b.max())
    row, near = np.nonzero((gap <= last + slack) & (gap < np.inf))
    parts = [slice(k, k + 50_000) for k in range(0, len(row), 50_000)]
    score = np.concatenate([np.empty(0), *(np.sqrt(((left[row[p]] - right[near[p]]) ** 2).sum(axis=1)) for p in parts)])
    order = np.lexsort((score, ids[near], row))
    row, own, score = row[order], ids[near[order]], score[order]
    keep = np.concatenate(([True], (row[1:] != row[:-1]) | (own[1:] != own[:-1])))[: len(row)]
    row, own, score = row[keep], own[keep], score[keep]
    order = np.lexsort((own, score, row))
    row, own, score = row[order], own[order], score[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < neighbours
    return names[row[keep]], own[keep], score[keep]


def _nearest(neighbours: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows sorted by cell, queries first: the nearest stored vectors of the cell for each query."""
    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[pa.RecordBatch]:
            left, right = np.concatenate(asked), np.concatenate(stored)
            names, ids = np.concatenate(asked_ids), np.concatenate(stored_ids)
            order = np.argsort(ids, kind="stable")
            ids, right = ids[order], right[order]
            for k in range(0, len(names), STEP):
                columns = _closest(names[k : k + STEP], left[k : k + STEP], ids, right, neighbours)
                yield pa.record_batch([pa.array(x) for x in columns], schema=schema)

        cell, asked, asked_ids, stored, stored_ids, held = None, [], [], [], [], 0
        for batch in batches:
            cells = batch.column(0).to_numpy()
            query = batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((cells[1:] != cells[:-1]) | (query[1:] != query[:-1])) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(cells)]):
                if a == b:
                    continue
                if cells[a] != cell:
                    if asked and stored:
                        yield from found()
                    cell, asked, asked_ids, stored, stored_ids, held = cells[a], [], [], [], [], 0
                ids, vectors = batch.column(2).slice(a, b - a).to_numpy(), matrix(batch.column(3).slice(a, b - a))
                if query[a]:
                    asked.append(vectors)
                    asked_ids.append(ids)
                elif asked:
                    stored.append(vectors)
                    stored_ids.append(ids)
                    held += b - a
                    if held >= BLOCK:
                        yield from found()
                        stored, stored_ids, held = [], [], 0
        if asked and stored:
            yield from found()

    return run


def nearest_neighbours(
    df: DataFrame, queries: F.Column, id: str = "vec_id", vector: str = "embedding", neighbours: int = 10, seed: int = 3
) -> DataFrame:
    """The nearest other vectors of each row for which ``queries`` holds, by Euclidean distance in double precision.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score`` (the distance),
    ties going to the smaller id.  Vectors that are null, empty or zero, or that
    hold a null or a non-finite number, take no part, nor do rows with a null id.
    All vectors need one length.  Of a query id with several vectors, the smallest asks.

    Of equal vectors, those with the smallest ids are stored once and stand for
    all, since no others can be among the nearest.  Queries and vectors of a leaf
    are dealt to cells by a hash, so that a full leaf is spread over tasks, and
    equal queries, which open the same leaves, are, too.
    """
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = staged(rows.where(usable("vector") & F.col("id").isNotNull()), "vectors")
    sample = sorted(r.vector for r in hashed_sample(rows.select("vector"), ["vector"], SAMPLE, seed).collect())
    result = "query_id long, id long, score double"
    if not sample:
        found = df.sparkSession.createDataFrame([], result)
    else:
        known = np.array(sample)
        rng = np.random.default_rng(seed)
        trees = [grow(known, rng) for _ in range(TREES)]
        most = tuned(trees, known, neighbours)

        # distinct vectors, with as many of their ids as a query could need
        ranked = F.row_number().over(Window.partitionBy("vector", F.pmod("id", F.lit(16))).orderBy("id"))
        few = rows.dropDuplicates(["id", "vector"]).withColumn("n", ranked).where(F.col("n") <= neighbours + 1)
        kinds = "id long, vector array<double>, leaves array<int>"
        stored = few.select("id", "vector").mapInArrow(_placed(trees, None), kinds)
        asked = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector")).mapInArrow(_placed(trees, most), kinds)
        asked = staged(asked, "queries").select(F.explode("leaves").alias("leaf"), F.lit(True).alias("asks"), "id", "vector")
        turns = F.broadcast(asked.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / ASKED).cast("int").alias("turns")))
        cells = F.greatest(F.lit(1), F.ceil(F.lit(rows.count() / (4 * BLOCK * max(t.leaves for t in trees))))).cast("int")
        stored = stored.select(F.explode("leaves").alias("leaf"), F.lit(False).alias("asks"), "id", "vector").withColumn(
            "part", F.pmod(F.xxhash64("id"), cells).cast("int")
        )
        stored = stored.join(turns, "leaf").withColumn("turn", F.explode(F.expr("sequence(0, turns - 1)")))
        asked = asked.join(turns, "leaf").withColumn("turn", F.expr("cast(pmod(xxhash64(id, 1), turns) as int)"))
        asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), cells - 1)))
        both = stored.unionByName(asked).select(F.xxhash64("leaf", "part", "turn").alias("cell"), "asks", "id", "vector")
        both = both.repartition("cell").sortWithinPartitions("cell", F.desc("asks"))
        found = both.mapInArrow(_nearest(neighbours), result)
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", F.col("id").alias(id), "score")
    )
