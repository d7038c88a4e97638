"""Helpers the corpus operators share: staged tables and groups of links."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from quarry.operators.graphs import connected_components
from quarry.session import run_dir

EDGES_AT_ONCE = 1_000_000


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Cuts lineage in a way that survives lost executors: later stages read the
    files instead of repeating the work that made them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sums_before(df: DataFrame, order: list[str], value: str, into: str = "before") -> DataFrame:
    """Add the sum of ``value`` over all rows that come before each one by the columns ``order``, which tell all rows apart.

    Rows are dealt to ranges and added up there; of each range, only the total
    meets the others, so that no task sees more than its range.
    """
    ranged = staged(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.sum(value).alias("_sum")).select("_range", F.sum("_sum").over(earlier).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_own", F.sum(value).over(within)).join(F.broadcast(starts), "_range")  # a row per range
    return summed.withColumn(into, F.coalesce("_start", F.lit(0)) + F.coalesce("_own", F.lit(0))).drop("_range", "_start", "_own")


class Groups:
    """Union-find over integers; the root of a group is its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            low, high = (a, b) if a < b else (b, a)
            self.parent[high] = low
            self.parent.setdefault(low, low)


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links a task reads by stars, a bounded number at a time."""

    def stars(groups: Groups) -> pa.RecordBatch:
        nodes = [x for x in groups.parent if groups.find(x) != x]
        return pa.record_batch(
            [pa.array(nodes, pa.int64()), pa.array([groups.find(x) for x in nodes], pa.int64())], ["src", "dst"]
        )

    groups, read = Groups(), 0
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            groups.union(a, b)
        read += batch.num_rows
        if read >= EDGES_AT_ONCE:
            yield stars(groups)
            groups, read = Groups(), 0
    yield stars(groups)


def linked_groups(
    rows: DataFrame, links: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter
) -> DataFrame:
    """``id`` and ``component`` (its group's smallest id) of every id in the links that ``links`` finds in ``rows``.

    By default, ``rows`` are the links (``src``, ``dst``) themselves.  Tasks
    contract their own links with union-find where they find them, so that one
    Python process a task does both and the distributed rounds only see a forest.
    """

    def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _forests(links(batches))

    forest = staged(rows.mapInArrow(contracted, "src long, dst long").distinct(), "forest")
    if forest.isEmpty():
        return forest.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    nodes = forest.select(F.col("src").alias("id"))
    return connected_components(nodes, forest).select("id", "component")


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix of ``uint64`` values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice stay near ``most_bytes`` together; one longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    start, total = 0, 0
    for k, size in enumerate(sizes.tolist()):
        if k > start and total + size > most_bytes:
            yield batch.slice(start, k - start)
            start, total = k, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)
    pa.default_memory_pool().release_unused()


def joined(large: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner", most_rows: int = 1_000_000) -> DataFrame:
    """Join with a staged table, sending it to every executor if it has ``most_rows`` at most; else by shuffling both."""
    few = small.limit(most_rows + 1).count() <= most_rows
    return large.join(F.broadcast(small) if few else small, on, how)


def sorted_runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Rows with an equal first column, from sorted batches; a run over ``most`` rows comes in parts, marked True."""
    held: list[pa.RecordBatch] = []
    key, rows, cut = None, 0, False
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        edges = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if a == b:
                continue
            if held and (keys[a] != key or rows >= most):
                cut = cut or keys[a] == key
                yield pa.Table.from_batches(held), cut
                cut = cut and keys[a] == key
                held, rows = [], 0
            key = keys[a]
            held.append(batch.slice(a, b - a))
            rows += b - a
    if held:
        yield pa.Table.from_batches(held), cut


def hashed_sample(df: DataFrame, keys: list[str], rows: int, seed: int = 0) -> DataFrame:
    """At most ``rows`` rows of ``df``: the first by a hash of ``keys`` in each of as many cells.

    The same rows give the same sample, in whatever order they come.  Tasks send
    on one number per cell; rows themselves move only once they are chosen.
    """
    own = F.xxhash64(F.lit(seed), *keys)
    first = df.select(own.alias("_hash")).groupBy(F.pmod("_hash", F.lit(rows)).alias("_cell")).agg(F.min("_hash").alias("_hash"))
    chosen = df.withColumn("_hash", own).join(F.broadcast(first.select("_hash")), "_hash")
    return chosen.dropDuplicates(["_hash"]).drop("_hash")


def joined_digests(df: DataFrame, key: str, piece: str, between: str = "") -> DataFrame:
    """``key`` and ``digest``: the SHA-256 (lower-case hex) of each key's pieces, joined by ``between``.

    Rows of a key must lie together, in order, within one partition.  A task
    hashes them as they come and never holds more than the batch at hand.
    """
    glue = between.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, None
        for batch in batches:
            done = []
            for own, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or own != name:
                    if state is not None:
                        done.append((name, state.hexdigest()))
                    name, state = own, hashlib.sha256(data)
                else:
                    state.update(glue + data)
            yield pa.record_batch(_columns(done), names=["key", "digest"])
        if state is not None:
            yield pa.record_batch(_columns([(name, state.hexdigest())]), names=["key", "digest"])

    field = df.schema[key].dataType
    kind = pa.binary() if field.typeName() == "binary" else pa.int64()

    def _columns(rows: list[tuple]) -> list[pa.Array]:
        return [pa.array([k for k, _ in rows], kind), pa.array([d for _, d in rows], pa.string())]

    rows = df.select(F.col(key).alias("key"), F.col(piece).cast("binary").alias("piece"))
    return rows.mapInArrow(run, f"key {field.simpleString()}, digest string").withColumnRenamed("key", key)
