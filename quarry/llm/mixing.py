"""Mix sources to target weights with a min-cost flow, repeating documents as little as possible."""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from quarry.llm.shared import joined, staged
from quarry.operators.ordering import with_row_index

WORD = r"[^\x20\x09-\x0D]+"
#: A document with a larger share of its pattern's words than one part in so many is placed one by one.
PARTS = 200
#: Membership patterns that the driver's flow network may have; patterns of one source that shares no document aren't in it.
MOST_PATTERNS = 20_000
HASH_BITS = 12


def source_targets(sources: DataFrame, weights: tuple[float, ...], repeats: int) -> DataFrame:
    """``sources`` (``source``, ``words``) with ``target``, the words wanted of each.

    Targets share all words by weight, and stop at ``repeats`` times what a source
    has.  Sources take the weights in code point order, null last, over and over.
    What a source can't give is shared again by weight among the others: the words
    for a unit of weight rise until every source is full or has its share.
    """
    placed = with_row_index(sources, [F.col("source").isNull(), F.col("source")], name="place")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    placed = staged(placed.select("source", "words", weight.alias("weight"), (F.col("words") * repeats).alias("most")), "source-weights")
    level = 0.0
    while True:
        full = F.col("most") < level * F.col("weight")
        words, given, left = placed.agg(
            F.sum("words"), F.sum(F.when(full, F.col("most")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if (words - given) / left <= level:
            return placed.select("source", "words", F.least("most", F.lit(level) * F.col("weight")).alias("target"))
        level = (words - given) / left


def routed(
    supply: dict[tuple, int], wanted: dict[str | None, float], repeats: int
) -> dict[tuple, int]:
    """Words to take from each membership pattern, repeats counted.

    Min-cost flow from patterns to the sources they belong to.  The n-th copy of
    a pattern's words is an edge of cost n squared, so repetition spreads evenly
    where sources overlap.  Each augmentation follows the cheapest open path.
    """
    edges: list[list] = []  # to, room, cost; the edge back follows each
    at: dict[object, list[int]] = defaultdict(list)

    def edge(a: object, b: object, room: int, cost: int) -> None:
        at[a].append(len(edges))
        edges.append([b, room, cost])
        at[b].append(len(edges))
        edges.append([a, 0, -cost])

    # sources that share no pattern don't meet: each group of them is a network of its own
    group: dict[object, object] = {}

    def top(x: object) -> object:
        while group.setdefault(x, x) != x:
            x = group[x]
        return x

    for pattern in supply:
        for source in pattern:
            group[top(("source", source))] = top(("source", pattern[0]))
    for pattern, words in supply.items():
        start = ("from", top(("source", pattern[0])))
        for n in range(1, repeats + 1):
            edge(start, ("pattern", pattern), words, n * n)
        for source in pattern:
            edge(("pattern", pattern), ("source", source), repeats * words, 0)
    for source, words in wanted.items():
        if ("source", source) in group:
            edge(("source", source), ("to", top(("source", source))), round(words), 0)

    for name in {top(("source", p[0])) for p in supply}:
        start, end = ("from", name), ("to", name)
        while True:
            cost, via, queue, queued = {start: 0}, {}, deque([start]), {start}
            while queue:
                a = queue.popleft()
                queued.discard(a)
                for k in at[a]:
                    b, room, price = edges[k]
                    if room > 0 and cost[a] + price < cost.get(b, float("inf")):
                        cost[b], via[b] = cost[a] + price, k
                        if b not in queued:
                            queue.append(b)
                            queued.add(b)
            if end not in via:
                break
            path, b = [], end
            while b != start:
                path.append(via[b])
                b = edges[via[b] ^ 1][0]
            flow = min(edges[k][1] for k in path)
            for k in path:
                edges[k][1] -= flow
                edges[k ^ 1][1] += flow
    taken = {p: 0 for p in supply}
    for a, ks in at.items():
        if a[0] == "from":
            for k in ks:
                taken[edges[k][0][1]] += edges[k ^ 1][1]
    return taken


def _long_ones(rows: pd.DataFrame) -> pd.DataFrame:
    """Of a pattern's few long documents, those that get one more copy: longest first, carrying the error on."""
    chosen, carry = [], 0.0
    rows = rows.sort_values(["_got", "_order"], ascending=[False, True])
    for words, share in zip(rows["_got"], rows["_share"]):
        carry += share * words
        chosen.append(carry >= words / 2)
        carry -= words * chosen[-1]
    return rows.loc[chosen, ["_key", "_order", "_got"]]


def _planned(patterns: DataFrame, weights: tuple[float, ...], repeats: int) -> DataFrame:
    """For each pattern (``_member``, ``_key``, ``_words``): the words to take, and the size and target of its first source.

    A source that shares no document gives its target.  Only where sources
    overlap is there anything to route: those patterns make up the flow network.
    """
    spark = patterns.sparkSession
    sources = patterns.select(F.explode("_member").alias("source"), "_words").groupBy("source").agg(F.sum("_words").alias("words"))
    held = patterns.agg(F.sum("_words")).first()[0]
    targets = source_targets(sources, weights, repeats)
    # overlapping sources share words, so that targets are shares of the words there are
    excess = held / max(1, targets.agg(F.sum("words")).first()[0])
    targets = staged(
        targets.select(
            "source", F.to_json(F.array("source")).alias("_first"), F.col("words").alias("source_size"), (F.col("target") * excess).alias("target")
        ),
        "source-targets",
    )
    plan = patterns.withColumn("_first", F.to_json(F.slice("_member", 1, 1))).join(targets.drop("source"), "_first")
    alone = F.least(F.bround("target").cast("long"), F.col("_words") * repeats)
    columns = ["_key", "_words", "source_size", "target"]

    several = patterns.where(F.size("_member") > 1)
    if several.isEmpty():
        return plan.select(*columns, alone.alias("_taken"))
    shared = several.select(F.explode("_member").alias("source")).distinct().select(F.to_json(F.array("source")).alias("_first"))
    network = plan.join(shared, "_first", "left_semi")
    found = network.select("_key", "_member", "_words").limit(MOST_PATTERNS + 1).collect()
    if len(found) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} patterns of overlapping sources; name fewer sources")
    keys = {tuple(r["_member"]): r["_key"] for r in sorted(found, key=lambda r: r["_key"])}
    words = {r["_key"]: r["_words"] for r in found}
    wanted = {r.source: r.target for r in targets.join(shared, "_first", "left_semi").collect()}  # no more than patterns name
    taken = routed({pattern: words[key] for pattern, key in keys.items()}, wanted, repeats)
    taken = spark.createDataFrame([(key, taken[pattern]) for pattern, key in keys.items()], "_key string, _routed long")
    return plan.join(F.broadcast(taken), "_key", "left").select(*columns, F.coalesce("_routed", alone).alias("_taken"))


def _order(id: str, text: str, seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), F.col(id), F.col(text))


def mix_sources(
    df: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    sources: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """How often a mix of as many words as ``df`` takes each document, so that sources meet their targets.

    ``sources`` holds a document's source, or an array where it belongs to
    several.  Documents are added up by membership pattern; the flow decides how
    many words each pattern gives; its documents get that many whole copies, and
    those first in a seeded order one more.  Long documents are placed first, so
    the total ends near its target.

    Returns ``id``, ``sources``, ``size`` (words), ``copies`` (0 to ``repeats``),
    ``source_size`` and ``target`` (of the first source named), and the seeded
    ``_order``.  A null or empty
    text has size 0 and copies 0.  Null is a source of its own, an empty array
    counts as null.  The same rows give the same mix, in whatever order they come.
    """
    spark = df.sparkSession
    many = df.schema[sources].dataType.typeName() == "array"
    member = F.col(sources) if many else F.array(F.col(sources))
    member = F.when(F.coalesce(F.size(member), F.lit(0)) <= 0, F.array(F.lit(None).cast("string"))).otherwise(
        F.array_sort(F.array_distinct(member.cast("array<string>")))
    )
    light = staged(
        df.select(
            F.col(id).alias("_id"),
            F.col(sources).alias("_sources"),
            member.alias("_member"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            _order(id, text, seed).alias("_order"),
        ),
        "mix-sizes",
    )
    patterns = light.groupBy("_member").agg(F.sum("size").alias("_words")).withColumn("_key", F.to_json("_member"))
    patterns = staged(patterns, "mix-patterns")
    if patterns.isEmpty():
        return light.select(
            F.col("_id").alias(id), F.col("_sources").alias(sources), "size", F.lit(0).alias("copies"),
            F.col("size").alias("source_size"), F.lit(0.0).alias("target"), "_order",
        )
    light = light.withColumn("_key", F.to_json("_member")).drop("_member")
    plan = _planned(patterns, weights, repeats).withColumn("_some", F.greatest(F.lit(1), "_words"))
    plan = staged(plan.withColumns({"_whole": F.expr("_taken div _some"), "_rest": F.expr("_taken % _some")}).drop("_some", "_taken"), "mix-plan")
    long = F.col("size") * PARTS > F.col("_words")
    keyed = joined(light, plan.select("_key", "_words", "_rest"), "_key").withColumn("_long", long)

    # PARTS long documents a pattern at most, equal rows counted as one
    share = F.max(F.col("_rest") / F.col("_words")).alias("_share")
    long_ones = keyed.where("_long and _rest > 0").groupBy("_key", "_order").agg(F.sum("size").alias("_got"), share)
    chosen = staged(long_ones.groupBy("_key").applyInPandas(_long_ones, "_key string, _order long, _got long"), "long-ones")
    got = chosen.groupBy("_key").agg(F.sum("_got").alias("_got"))
    plan = plan.join(got, "_key", "left").withColumn("_rest", F.greatest(F.lit(0), F.col("_rest") - F.coalesce("_got", F.lit(0)))).drop("_got")

    # short documents: whole hash cells first, then a running total within the cell that crosses the rest
    cell = F.shiftrightunsigned("_order", 64 - HASH_BITS)
    upto = Window.partitionBy("_key").orderBy("_cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = keyed.where("not _long").groupBy("_key", cell.alias("_cell")).agg(F.sum("size").alias("_in"))
    cells = cells.withColumn("_upto", F.sum("_in").over(upto)).join(plan.select("_key", "_rest"), "_key")
    cells = cells.where("_upto >= _rest").groupBy("_key").agg(
        F.min_by(F.struct("_cell", (F.col("_upto") - F.col("_in")).alias("before")), "_cell").alias("_edge")
    )
    plan = staged(plan.join(cells, "_key", "left"), "mix-plan")
    keyed = joined(light, plan, "_key").withColumns({"_long": long, "_cell": cell})
    keyed = keyed.withColumn("_crossing", F.expr("not _long and _edge is not null and _cell = _edge._cell"))
    running = Window.partitionBy("_key").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossing = keyed.where("_crossing").withColumn(
        "_more", F.sum("size").over(running) - F.col("size") / 2 + F.col("_edge.before") <= F.col("_rest")
    )
    picked = chosen.select("_key", "_order", F.lit(True).alias("_picked"))
    others = joined(keyed.where("not _crossing"), picked, ["_key", "_order"], "left").withColumn(
        "_more", F.expr("if(_long, coalesce(_picked, false), _edge is null or _cell < _edge._cell)")
    )
    columns = [
        F.col("_id").alias(id), F.col("_sources").alias(sources), "size",
        F.expr("if(size = 0, 0, _whole + if(_more and _whole < %d, 1, 0))" % repeats).cast("int").alias("copies"),
        "source_size", "target", "_order",
    ]
    return crossing.select(*columns).unionByName(others.select(*columns))


def mixed_documents(df: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 42, **how) -> DataFrame:
    """The mix itself: the rows of ``df``, each as often as ``mix_sources`` says.

    Rows with the same id and text share their copies out evenly, so that none is lost.
    """
    mix = mix_sources(df, id, text, seed=seed, **how)
    copies = mix.groupBy("_order").agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    copies = staged(copies.where("_copies > 0"), "copies")
    rows = joined(df.withColumn("_order", _order(id, text, seed)), copies, "_order")
    repeated = copies.where("_rows > 1")
    if not repeated.isEmpty():
        several = rows.where("_rows > 1").withColumn("_place", F.monotonically_increasing_id())
        several = with_row_index(several, ["_place"], name="_place", partition_by=["_order"])
        share = F.expr("_copies div _rows + if(_place < _copies % _rows, 1, 0)")
        several = several.withColumn("_copies", share).drop("_place").where("_copies > 0")
        rows = rows.where("_rows = 1").unionByName(several)
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*df.columns)
