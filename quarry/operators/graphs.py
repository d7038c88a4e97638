"""Pointer chains, cycles, trees and connected components as iterated joins.

Iterative operators run a small number of rounds of joins, checkpoint each
round to the shared folder (cutting lineage, and surviving executor loss),
test for convergence, and raise at a round limit instead of returning a
partial answer.

* ``walk_pointers`` - pointer doubling: ceil(log2 n) + 1 rounds follow every
  chain to its end, carrying step counts and value sums.
* ``detect_cycles`` - which rows lie on, or lead into, a loop of pointers.
* ``path_sums`` - root-to-leaf value sums of a forest given by parent pointers.
* ``subtree_totals`` - rows and values below every row, loops included.
* ``connected_components`` - alternating large-star and small-star rounds
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
* ``grid_components`` / ``count_islands`` - 4-connected regions of occupied grid cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def walk_pointers(df: DataFrame, id: str, next_id: str, value: str | None = None, max_rounds: int = 64) -> DataFrame:
    """Follow ``next_id`` from every row until the walk ends or provably loops.

    A walk ends at a row whose ``next_id`` is NULL or names no row.  Result
    columns: ``id``, ``end_id`` (last row of the walk), ``steps`` (steps to
    the end), ``total`` (sum of ``value`` over the rows of the walk, both
    ends included, NULL counting 0), ``reaches_cycle`` and ``on_cycle``.  For
    rows reaching a cycle, ``end_id``, ``steps`` and ``total`` are NULL.

    ``ids`` must be unique.  Pointer doubling: after round k every pointer
    skips 2**k steps.  A finite walk that is still open after round k passes
    a row whose walk ends in round k + 1; so once a round ends no walk, every
    open walk enters a cycle.  From then on only those rows keep doubling,
    among themselves, until the skip covers their number; their pointers then
    lie on cycles and their targets are exactly the cycle rows.  Rounds grow
    with the log of the longest chain, not of the table.
    """
    spark = df.sparkSession
    shared_dir(spark)
    val = F.coalesce(F.col(value), F.lit(0)).cast("long") if value else F.lit(0).cast("long")
    nodes = df.select(F.col(id).alias("id"), F.col(next_id).alias("nxt"), val.alias("val"))
    targets = nodes.select(F.col("id").alias("_t"))
    start = nodes.join(targets, nodes["nxt"] == targets["_t"], "left").select(
        "id", F.when(F.col("_t").isNotNull(), F.col("nxt")).alias("ptr"), "val"
    )
    state = _checkpoint(
        start.select(
            "id",
            "ptr",
            F.col("val").alias("total"),
            F.when(F.col("ptr").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("steps"),
            F.col("id").alias("end_id"),
        )
    )
    done = state.where(F.col("ptr").isNull())
    active = _checkpoint(state.where(F.col("ptr").isNotNull()))
    open_walks = active.count()
    skip = 1
    looping = False
    for _ in range(max_rounds):
        if open_walks == 0 or (looping and skip >= open_walks):
            break
        # while walks can still end, pointers may lead to finished rows; afterwards only to open ones
        ahead_from = active if looping else state
        ahead = ahead_from.select(
            F.col("id").alias("ptr"), F.col("ptr").alias("_p"), F.col("total").alias("_s"),
            F.col("steps").alias("_k"), F.col("end_id").alias("_e"),
        )
        stepped = _checkpoint(
            active.join(ahead, "ptr").select(
                "id",
                F.col("_p").alias("ptr"),
                (F.col("total") + F.col("_s")).alias("total"),
                (F.col("steps") + F.col("_k")).alias("steps"),
                F.col("_e").alias("end_id"),
            )
        )
        skip *= 2
        if looping:
            active = stepped
            continue
        finished = stepped.where(F.col("ptr").isNull())
        active = _checkpoint(stepped.where(F.col("ptr").isNotNull()))
        still_open = active.count()
        looping = still_open == open_walks
        open_walks = still_open
        done = done.unionByName(finished)
        state = done.unionByName(active)
    else:
        raise RuntimeError(f"pointer walks did not settle in {max_rounds} rounds")
    cycle_rows = active.select(F.col("ptr").alias("id")).distinct().withColumn("on_cycle", F.lit(True))
    result = done.select(
        "id", "end_id", "steps", "total", F.lit(False).alias("reaches_cycle")
    ).unionByName(
        active.select(
            "id",
            F.lit(None).cast("long").alias("end_id"),
            F.lit(None).cast("long").alias("steps"),
            F.lit(None).cast("long").alias("total"),
            F.lit(True).alias("reaches_cycle"),
        )
    )
    return result.join(cycle_rows, "id", "left").withColumn("on_cycle", F.coalesce("on_cycle", F.lit(False)))


def detect_cycles(df: DataFrame, id: str, next_id: str) -> DataFrame:
    """Per row: ``in_loop`` (on a cycle; a self-pointer counts), ``reaches_loop``
    (its walk enters a cycle) and ``depth`` (steps to the end, NULL when looping)."""
    walked = walk_pointers(df, id, next_id)
    return walked.select(
        F.col("id").alias(id),
        F.col("on_cycle").alias("in_loop"),
        F.col("reaches_cycle").alias("reaches_loop"),
        F.col("steps").alias("depth"),
    )


def path_sums(df: DataFrame, id: str, parent_id: str, value: str, target) -> DataFrame:
    """Per root (NULL parent): its leaves, the largest root-to-leaf sum of ``value``
    (NULL counting 0), and whether some such sum equals ``target``.

    Every row walks up to its root carrying the sum; leaves are rows nobody
    names as parent.  Rows below a dangling parent or a loop are ignored.
    """
    walked = walk_pointers(df, id, parent_id, value)
    roots = df.where(F.col(parent_id).isNull()).select(F.col(id).alias("end_id"))
    parents = df.where(F.col(parent_id).isNotNull()).select(F.col(parent_id).alias("id"))
    leaves = walked.join(parents, "id", "left_anti").join(roots, "end_id", "left_semi")
    return leaves.groupBy(F.col("end_id").alias("root_id")).agg(
        F.count(F.lit(1)).alias("leaves"),
        F.max("total").alias("max_path"),
        F.bool_or(F.col("total") == F.lit(target)).alias("has_target"),
    )


def subtree_totals(df: DataFrame, id: str, parent_id: str, value: str, max_rounds: int = 64) -> DataFrame:
    """Per row: ``below`` (other rows whose walk along ``parent_id`` reaches it) and ``total`` (their ``value``).

    Pointers of loop rows are cut first, which leaves a forest.  There, after
    round k, each row holds the sums of the 2**k levels from itself downwards
    and adds those of the rows 2**k levels below it.  Rows of one loop then
    share what hangs below any of them.  NULL values count 0.
    """
    own = F.coalesce(value, F.lit(0)).cast("long")
    looped = detect_cycles(df.select(id, parent_id), id, parent_id).select(F.col(id).alias("id"), "in_loop")
    known = df.select(F.col(id).alias("ptr"))
    nodes = _checkpoint(df.select(F.col(id).alias("id"), F.col(parent_id).alias("up"), own.alias("own")).join(looped, "id"))
    up = nodes.where(~F.col("in_loop")).select("id", F.col("up").alias("ptr")).join(known, "ptr", "left_semi")
    state = _checkpoint(nodes.join(up, "id", "left").select("id", "ptr", F.lit(1).alias("n"), F.col("own").alias("total")))
    for _ in range(max_rounds):
        open_rows = state.where(F.col("ptr").isNotNull())
        if open_rows.isEmpty():
            break
        gained = open_rows.groupBy(F.col("ptr").alias("id")).agg(F.sum("n").alias("_n"), F.sum("total").alias("_total"))
        ahead = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("_next"))
        state = _checkpoint(
            state.join(gained, "id", "left").join(ahead, "ptr", "left").select(
                "id",
                F.col("_next").alias("ptr"),
                (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
                (F.col("total") + F.coalesce("_total", F.lit(0))).alias("total"),
            )
        )
    else:
        raise RuntimeError(f"subtree totals did not settle in {max_rounds} rounds")
    on_loop = nodes.where("in_loop")
    loops = connected_components(on_loop.select("id"), on_loop.select(F.col("id").alias("src"), F.col("up").alias("dst")))
    members = loops.select("id", "component")
    shared = members.join(state, "id").groupBy("component").agg(F.sum("n").alias("_n"), F.sum("total").alias("_total"))
    of_loop = members.join(shared, "component").drop("component")
    return nodes.join(state, "id").join(of_loop, "id", "left").select(
        F.col("id").alias(id),
        (F.coalesce("_n", "n") - 1).alias("below"),
        (F.coalesce("_total", "total") - F.col("own")).alias("total"),
    )


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).where(
        F.col("u") != F.col("v")
    ).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (direction
    ignored; edges to unknown ids add those ids as nodes).  Result: ``id``,
    ``component``, ``size``.

    Each round is a large-star step (every node links its larger neighbours
    to its smallest neighbour) and a small-star step (every node links itself
    and its smaller neighbours to the smallest of them), both as aggregates
    plus joins; the edge set converges to one star per component.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    e = _checkpoint(_undirected(edges))
    size = e.count()
    for _ in range(max_rounds):
        both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
            e.select(F.col("v").alias("x"), F.col("u").alias("y"))
        )
        low = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = both.join(low, "x").where(F.col("y") > F.col("x")).select(F.col("y").alias("src"), F.col("m").alias("dst"))
        e1 = _undirected(large)
        low2 = e1.groupBy("v").agg(F.min("u").alias("m"))
        small = e1.join(low2, "v").select(F.col("u").alias("src"), F.col("m").alias("dst")).unionByName(
            low2.select(F.col("v").alias("src"), F.col("m").alias("dst"))
        )
        e2 = _checkpoint(_undirected(small))
        size2 = e2.count()
        # both edge sets are distinct: equal sizes and one containment mean equal sets
        converged = size2 == size and e2.exceptAll(e).isEmpty()
        e, size = e2, size2
        if converged:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = e.groupBy(F.col("v").alias("id")).agg(F.min("u").alias("component"))
    all_ids = nodes.select("id").unionByName(e.select(F.col("u").alias("id"))).unionByName(
        e.select(F.col("v").alias("id"))
    ).distinct()
    labeled = all_ids.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    sizes = labeled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labeled.join(sizes, "component").select("id", "component", "size")


def grid_components(cells: DataFrame, row: str, col: str, grid: list[str] | tuple = ()) -> DataFrame:
    """4-connected regions of occupied cells ``(grid..., row, col)`` (integer coordinates).

    Cells get dense ids; edges join each cell to its right and lower
    neighbour by equi-joins; then ``connected_components``.  Result: the cell
    columns plus ``component`` (a cell id) and ``size``.
    """
    from quarry.operators.ordering import with_row_index

    keys = [*grid, row, col]
    distinct = cells.select(*keys).where(F.col(row).isNotNull() & F.col(col).isNotNull()).distinct()
    ided = with_row_index(distinct, keys, name="id")
    right = ided.select(*grid, row, (F.col(col) - 1).alias(col), F.col("id").alias("dst"))
    down = ided.select(*grid, (F.col(row) - 1).alias(row), col, F.col("id").alias("dst"))
    edges = ided.join(right, keys).select(F.col("id").alias("src"), "dst").unionByName(
        ided.join(down, keys).select(F.col("id").alias("src"), "dst")
    )
    comps = connected_components(ided.select("id"), edges)
    return ided.join(comps, "id").select(*keys, "component", "size")


def count_islands(cells: DataFrame, row: str, col: str, grid: list[str] | tuple = ()) -> DataFrame:
    """Per grid: occupied cells, 4-connected islands (single cells included) and the largest island."""
    comps = grid_components(cells, row, col, grid)
    sizes = comps.groupBy(*grid, "component").agg(F.count(F.lit(1)).alias("_n"))
    return sizes.groupBy(*grid).agg(
        F.sum("_n").cast("long").alias("cells"), F.count(F.lit(1)).alias("islands"), F.max("_n").alias("largest")
    )
