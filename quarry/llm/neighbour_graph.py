"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours.  The lists start from
vectors that share random hyperplane codes, and improve by comparing the
neighbours of each vector with one another: a neighbour's neighbour is likely a
neighbour, too.  Vectors that are linked form a group.  A list has places of its
own for vectors outside the group, so that many close copies can't fill it, and
these places are searched anew, with other codes, until no groups are joined any
more and an audit against brute force finds enough.  Then all members of a group
are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quarry.llm.forest import matrix, usable
from quarry.llm.shared import hashed_sample, linked_groups, sorted_runs, staged

#: Neighbours that a list holds at first within its vector's group, and as many outside; doubled whenever an audit finds too few links.
LIST = 6
TABLES = 4
#: Vectors that a task compares with one another at once.
BLOCK = 1_024
#: Vectors whose links the audit looks up by brute force, at most, and the share of them that must be known.
AUDITED, RECALL = 1_000, 0.995
ROUNDS = 20

EDGE = pa.schema([("src", pa.int64()), ("dst", pa.int64()), ("sim", pa.float64()), ("inside", pa.bool_())])
EDGES = "src long, dst long, sim double, inside boolean"


def units(column: pa.Array) -> np.ndarray:
    """Vectors of length 1, in double precision."""
    rows = matrix(column)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _coded(planes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add a code for each table: the sides of random hyperplanes on which a vector lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = units(batch.column(3))
                codes = np.stack([((rows @ p.T >= 0) @ (1 << np.arange(len(p)))).astype(np.int64) for p in planes], axis=1)
                yield pa.record_batch([*batch.columns, pa.array(codes.tolist(), pa.list_(pa.int64()))], ["node", "label", "component", "vector", "codes"])

    return run


def _first_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (bucket, node, component, vector), sorted: the nearest of each node in its bucket that are outside its group."""
    for table, _ in sorted_runs(batches, BLOCK):
        if len(table) < 2:
            continue
        nodes, group, rows = table.column(1).to_numpy(), table.column(2).to_numpy(), units(table.column(3))
        sims = rows @ rows.T
        sims[group[:, None] == group] = -2
        few = min(LIST, len(nodes) - 1)
        near = np.argpartition(-sims, few - 1, axis=1)[:, :few].reshape(-1)
        at = np.repeat(np.arange(len(nodes)), few)
        keep = sims[at, near] > -2
        at, near = at[keep], near[keep]
        yield pa.record_batch([pa.array(nodes[at]), pa.array(nodes[near]), pa.array(sims[at, near]), pa.array(np.zeros(len(at), bool))], schema=EDGE)


def _closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (meeting, node, component, near, far, vector), sorted: pairs that meet and are closer than a floor of theirs.

    The floor is ``near`` for pairs of one group and ``far`` for others.
    """
    out: list[tuple[np.ndarray, ...]] = []
    held = 0
    for table, _ in sorted_runs(batches, BLOCK):
        if len(table) > 1:
            nodes, group, near, far = (table.column(k).to_numpy() for k in (1, 2, 3, 4))
            rows = units(table.column(5))
            sims, inside = rows @ rows.T, group[:, None] == group
            floor = np.where(inside, near[:, None], far[:, None])
            a, b = np.nonzero((sims > floor + 1e-12) & (nodes[:, None] != nodes))
            out.append((nodes[a], nodes[b], sims[a, b], inside[a, b]))
            held += len(a)
        if held > 100_000:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], schema=EDGE)
            out, held = [], 0
    if held:
        yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], schema=EDGE)


def _shortened(edges: DataFrame, most: int) -> DataFrame:
    """The nearest ``most`` neighbours of each node within its group, and as many outside."""
    nearest = Window.partitionBy("src", "inside").orderBy(F.desc("sim"), "dst")
    edges = edges.groupBy("src", "dst", "inside").agg(F.max("sim").alias("sim")).select("src", "dst", "sim", "inside")
    return edges.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= most).drop("n")


def _regrouped(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """``lists`` with ``inside`` as the groups are now."""
    left = groups.select(F.col("id").alias("src"), F.col("component").alias("a"))
    right = groups.select(F.col("id").alias("dst"), F.col("component").alias("b"))
    found = lists.drop("inside").join(left, "src", "left").join(right, "dst", "left")
    return found.select("src", "dst", "sim", F.coalesce(F.expr("a = b"), F.lit(False)).alias("inside"))


def _descended(nodes: DataFrame, lists: DataFrame, most: int) -> DataFrame:
    """One round: each node's neighbours, and those it is a neighbour of, meet there and are compared."""

    def floor(inside: F.Column) -> F.Column:
        return F.when(F.count_if(inside) >= most, F.min(F.when(inside, F.col("sim")))).otherwise(-2.0)

    floors = lists.groupBy("src").agg(floor(F.col("inside")).alias("near"), floor(~F.col("inside")).alias("far"))
    back = lists.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "sim", "inside")
    meet = lists.unionByName(_shortened(back, most)).select(F.col("src").alias("meeting"), F.col("dst").alias("node")).distinct()
    sent = nodes.join(floors, nodes["node"] == floors["src"], "left").select(
        "node", "component", *(F.coalesce(c, F.lit(-2.0)).alias(c) for c in ("near", "far")), "vector"
    )
    rows = meet.join(sent, "node").select("meeting", "node", "component", "near", "far", "vector")
    rows = rows.repartition("meeting").sortWithinPartitions("meeting")
    return staged(_shortened(lists.unionByName(rows.mapInArrow(_closer, EDGES)), most), "neighbours")


def _grouped(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``nodes`` with the component of each, which is its own if it has no links."""
    own = nodes.join(groups.withColumnRenamed("id", "node"), "node", "left")
    return own.select("node", "label", F.coalesce("component", "node").alias("component"), "vector")


def _audited(nodes: DataFrame, groups: DataFrame, least: float) -> float:
    """The share of a node's links whose ends are in one group, on average over the sampled nodes that have links.

    The links are found by brute force over all nodes and counted where they are
    found: a task returns two numbers per sampled node.  Each node counts once,
    so that a large group doesn't hide what small ones lack.
    """
    nodes = _grouped(nodes, groups)
    sample = hashed_sample(nodes, ["node"], AUDITED, seed=11).toArrow().combine_chunks()
    if not len(sample):
        return 1.0
    own, labels, group = (sample.column(c).to_numpy()[:, None] for c in ("node", "label", "component"))
    known = units(sample.column("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, met = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
        for batch in batches:
            if batch.num_rows:
                ids, kinds, groups = (batch.column(k).to_numpy() for k in range(3))
                near = (known @ units(batch.column(3)).T >= least) & (labels == kinds) & (own != ids)
                links += near.sum(axis=1)
                met += (near & (group == groups)).sum(axis=1)
        yield pa.record_batch([pa.array(own[:, 0]), pa.array(links), pa.array(met)], ["node", "links", "met"])

    counts = nodes.select("node", "label", "component", "vector").mapInArrow(run, "node long, links long, met long")
    shares = counts.groupBy("node").agg(F.sum("links").alias("links"), F.sum("met").alias("met")).where("links > 0")
    return shares.agg(F.coalesce(F.avg(F.col("met") / F.col("links")), F.lit(1.0))).first()[0]


def _counted(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows (block, side, node, copies, vector), sorted: how many vectors each node links with in its block.

    Side 0 is compared with itself, or with side 1 where there is one.
    """
    schema = pa.schema([("node", pa.int64()), ("links", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cut in sorted_runs(batches, 8 * BLOCK):
            if cut:
                raise ValueError("a block is larger than planned")
            side, nodes, copies = (table.column(k).to_numpy() for k in (1, 2, 3))
            rows = units(table.column(4))
            left, right = side == 0, side == 1 if (side == 1).any() else side == 0
            near = rows[left] @ rows[right].T >= least
            if (side == 1).any():
                found = [(nodes[left], near @ copies[right]), (nodes[right], near.T @ copies[left])]
            else:
                near |= np.eye(len(near), dtype=bool)  # its own copies, of which one is itself
                found = [(nodes, near @ copies - 1)]
            for ids, links in found:
                yield pa.record_batch([pa.array(ids), pa.array(links.astype(np.int64))], schema=schema)

    return run


def vector_groups(
    df: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98, seed: int = 1
) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    Returns a row for each row of ``df``: ``id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links, its own
    included) and ``kept`` (whether that is its own).

    Vectors that are null, empty or zero, or hold a null or a non-finite number,
    link with nothing, nor do rows with a null label or id.  A repeated row counts
    once.  Rows that repeat an id with other vectors are vectors of their own.
    An error is raised if too many links are still missing after the last round.
    """
    spark = df.sparkSession
    good = usable(vector) & F.col(label).isNotNull() & F.col(id).isNotNull()
    node = F.when(good, F.xxhash64(label, vector))
    rows = staged(df.select(F.col(id).cast("long").alias("id"), node.alias("node"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")), "vectors")
    good_rows = rows.where(F.col("node").isNotNull())
    ids = good_rows.select("node", "id").distinct().groupBy("node").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    nodes = staged(good_rows.select("node", "label", "vector").dropDuplicates(["node"]).join(ids, "node"), "nodes")
    first = nodes.select("vector").first()
    if first is None:
        return rows.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))

    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0]
    bits = max(0, math.ceil(math.log2(largest / 128)))
    rng = np.random.default_rng(seed)
    kind = nodes.schema["vector"].dataType.simpleString()
    most, joined = LIST, 0
    lists = spark.createDataFrame([], EDGES)
    groups = spark.createDataFrame([], "id long, component long")
    for turn in range(ROUNDS):
        grouped = _grouped(nodes, groups)
        planes = rng.normal(size=(TABLES, bits, len(first.vector)))
        coded = grouped.mapInArrow(_coded(planes), f"node long, label long, component long, vector {kind}, codes array<long>")
        buckets = coded.select("node", "label", "component", "vector", F.posexplode("codes").alias("t", "code")).select(
            F.xxhash64("label", "t", "code").alias("bucket"), "node", "component", "vector"
        )
        buckets = buckets.repartition("bucket").sortWithinPartitions("bucket", F.xxhash64("node", F.lit(turn)))
        fresh = buckets.mapInArrow(_first_lists, EDGES)
        lists = staged(_shortened(_regrouped(lists, groups).unionByName(fresh), most), "neighbours")
        lists = _descended(grouped, lists, most)
        # links found earlier stay, though closer neighbours may have taken their places
        links = lists.where(F.col("sim") >= least).select("src", "dst")
        links = links.unionByName(groups.select(F.col("id").alias("src"), F.col("component").alias("dst")))
        groups = staged(linked_groups(links), "vector-groups")
        before, joined = joined, groups.where(F.col("id") != F.col("component")).count()
        if joined == before or turn == ROUNDS - 1:
            if _audited(nodes, groups, least) >= RECALL:
                break
            most *= 2
    else:
        raise RuntimeError(f"after {ROUNDS} rounds, the neighbour lists still lack links")

    # all members of a linked group are compared, in blocks of bounded size, so that no list stays cut off
    members = nodes.join(groups.withColumnRenamed("id", "node"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK)).cast("int").alias("parts"), F.min("id").alias("lowest"))
    members = staged(members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")), "members")
    pairs = F.expr("transform(sequence(0, parts - 1), x -> struct(least(x, part) as a, greatest(x, part) as b))")
    placed = members.withColumn("pair", F.explode(pairs)).select(
        F.xxhash64("component", "pair.a", "pair.b").alias("block"),
        F.when(F.col("part") == F.col("pair.a"), 0).otherwise(1).alias("side"),
        "node", "copies", "vector",
    )
    placed = placed.repartition("block").sortWithinPartitions("block", "side")
    links = placed.mapInArrow(_counted(least), "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    known = ids.join(links, "node", "left").join(members.select("node", "lowest"), "node", "left").select(
        "node", F.coalesce("links", F.col("copies") - 1).alias("n_links"), F.coalesce("lowest", "id").alias("component_id")
    )
    result = rows.select("id", "node").join(known, "node", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
    )
