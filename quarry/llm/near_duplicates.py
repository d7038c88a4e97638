"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

1. One pass over the texts makes a signature per document.  In a SuperMinHash,
   an element ranks the slots by a permutation of its own: its n-th random value
   goes to its n-th slot and counts n more, so that slots are filled evenly and
   the pass stops as soon as no further value can be a minimum.
2. Documents with equal sets become one class; only classes go on.
3. Classes that agree in all rows of a band meet in a bucket.  There, those whose
   signatures agree often enough join one candidate group.
4. Within a candidate group, full sets are compared.  Groups with too many words
   for one task are cut into blocks, each pair of which is compared somewhere.
5. Union-find joins what is linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.shared import Groups, joined, linked_groups, mixed, sorted_runs, staged, text_slices
from quarry.llm.shingles import shingle_sets

BANDS, ROWS = 20, 3
SLOTS = BANDS * ROWS
SLICE_BYTES = 400_000
#: Classes of a bucket that a task compares with one another; a fuller bucket becomes a candidate group as it is.
BUCKET_ROWS = 4_000
#: Shingles of a candidate group that a task holds at once.
BLOCK_SHINGLES = 600_000


def signatures(hashes: np.ndarray, starts: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures (documents x slots, ``uint64``) of the sets ``hashes[starts[d]:starts[d + 1]]``."""
    docs = len(starts) - 1
    sizes = np.diff(starts)
    out = np.full((docs, slots), np.iinfo(np.uint64).max, np.uint64)
    flat = out.reshape(-1)
    of = np.repeat(np.arange(docs), sizes)
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(hashes), 1))
    ranks = order.reshape(-1)
    rows = np.arange(len(hashes))
    state = hashes
    for step in range(slots):
        if step:
            open_docs = out.max(axis=1) >= np.uint64(step) << np.uint64(56)
            going = open_docs[of[rows]]
            rows, state = rows[going], state[going]
        if not len(rows):
            break
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        pick = rows * slots + step + (state % np.uint64(slots - step)).astype(np.int64)
        slot = ranks[pick]
        ranks[pick] = ranks[rows * slots + step]
        value = (np.uint64(step) << np.uint64(56)) | (mixed(state) >> np.uint64(8))
        np.minimum.at(flat, of[rows] * slots + slot, value)
    return out


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From id, text and the text's hash: id, that hash, set size, set hash, one byte per slot, band keys."""
    salt = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        for part in text_slices(batch, 1, SLICE_BYTES):
            hashes, starts = shingle_sets(part.column(1))
            sizes = np.diff(starts)
            signed = signatures(hashes, starts)
            small = (mixed(signed) & np.uint64(255)).astype(np.uint8)
            keys = np.tile(salt, (len(sizes), 1))
            for k in range(ROWS):
                keys = mixed(keys + signed[:, k::ROWS])
            yield pa.record_batch(
                [
                    *(part.column(k) for k in (0, 2)),
                    pa.array(sizes, pa.int64()),
                    pa.array(set_hashes(hashes, starts).view(np.int64)),
                    pa.array([x.tobytes() for x in small], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, (len(sizes) + 1) * BANDS, BANDS), pa.int32()), pa.array(keys.reshape(-1).view(np.int64))
                    ),
                ],
                ["id", "text_hash", "n_shingles", "class", "slots", "bands"],
            )


def set_hashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each whole set, whatever its order."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(0x5851F42D4C957F2D)))))
    return mixed(total[starts[1:]] - total[starts[:-1]] + np.diff(starts).astype(np.uint64))


def _likely(agreeing: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows sorted by band key: links between classes whose signatures agree in so many slots.

    A bucket that comes in parts is linked as a whole through a node for its key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src: list[int] = []
        dst: list[int] = []
        for table, cut in sorted_runs(batches, BUCKET_ROWS):
            classes = table.column("class").to_numpy()
            if cut:
                src += classes.tolist()
                dst += [table.column(0)[0].as_py()] * len(classes)
            elif len(classes) > 1:
                slots = np.frombuffer(b"".join(table.column("slots").to_pylist()), np.uint8).reshape(len(classes), -1)
                left = np.arange(len(classes))
                while len(left) > 1:  # a breadth-first walk over likely pairs
                    front, left = left[:1], left[1:]
                    root = classes[front[0]]
                    while len(front) and len(left):
                        near = (slots[left] == slots[front[0]]).sum(axis=1) >= agreeing
                        src += classes[left[near]].tolist()
                        dst += [root] * int(near.sum())
                        front, left = np.concatenate((front[1:], left[near])), left[~near]
            if len(src) > 50_000:
                yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])
                src, dst = [], []
        yield pa.record_batch([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return run


def linked_sets(hashes: np.ndarray, starts: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets with ``100 * intersection >= percent * union``, without those that earlier pairs connect.

    Intersections are counted over lists of the sets that share an element.
    """
    n = len(starts) - 1
    sizes = np.diff(starts)
    of = np.repeat(np.arange(n), sizes)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, bool)
    begin = np.flatnonzero(new)
    length = np.diff(np.append(begin, len(ranked)))
    which = np.empty(len(ranked), np.int64)
    which[order] = np.cumsum(new) - 1
    holders = of[order]
    groups = Groups()
    for d in range(n - 1):
        own = which[starts[d] : starts[d + 1]]
        own = own[length[own] > 1]
        if not len(own):
            continue
        many = length[own]
        skip = np.repeat(begin[own] - np.concatenate(([0], np.cumsum(many)[:-1])), many)
        shared = np.bincount(holders[skip + np.arange(len(skip))], minlength=n)
        hit = 100 * shared >= percent * (sizes + sizes[d] - shared)
        for e in (np.flatnonzero(hit[d + 1 :]) + d + 1).tolist():
            if groups.find(d) != groups.find(e):
                groups.union(d, e)
                yield d, e


def _verified(percent: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From block, class and text, sorted by block: links confirmed on full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(hashes: list[np.ndarray], classes: list[int]) -> pa.RecordBatch:
            starts = np.concatenate(([0], np.cumsum([len(x) for x in hashes])))
            found = list(linked_sets(np.concatenate(hashes), starts, percent)) if len(hashes) > 1 else []
            return pa.record_batch(
                [pa.array([classes[a] for a, _ in found], pa.int64()), pa.array([classes[b] for _, b in found], pa.int64())],
                ["src", "dst"],
            )

        block, sets, classes, seen = None, [], [], set()
        for batch in batches:
            for part in text_slices(batch, 2, SLICE_BYTES):
                hashes, starts = shingle_sets(part.column(2), width)
                own = set_hashes(hashes, starts).view(np.int64).tolist()
                for k, (at, wanted) in enumerate(zip(part.column(0).to_pylist(), part.column(1).to_pylist())):
                    if at != block:
                        if len(sets) > 1:
                            yield links(sets, classes)
                        block, sets, classes, seen = at, [], [], set()
                    if own[k] == wanted and wanted not in seen:  # other rows with this id are other documents
                        seen.add(wanted)
                        classes.append(wanted)
                        sets.append(hashes[starts[k] : starts[k + 1]].copy())
        if len(sets) > 1:
            yield links(sets, classes)

    return run


def near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose sets of 5-word shingles have ``percent`` or more of their union in common.

    Returns ``id``, ``n_shingles`` (distinct ones), ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether
    that is its own), a row for each row of ``df``.

    A text of fewer than five words is one shingle; null texts and texts without
    words have none and link with nothing.  Rows that repeat an id keep their own
    texts.  A row with a null id links with nothing: its component is null and it
    isn't kept.  ``text_hash`` tells rows with one id apart.  Pairs at the limit are missed with a chance of 2 in 100,000,
    pairs above it more rarely; every link is confirmed on the full sets.
    """
    spark = df.sparkSession
    texts = df.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    signed = staged(
        texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_signed, "id long, text_hash long, n_shingles long, class long, slots binary, bands array<long>"), "signatures"
    )
    named = signed.where("id is not null and n_shingles > 0")
    classes = named.groupBy("class").agg(F.min("id").alias("id"), F.max("n_shingles").alias("n_shingles"))

    # equal sets have equal signatures, so any row stands for its class
    one = named.join(classes.select("class", "id"), ["class", "id"], "left_semi")
    buckets = one.select(F.explode("bands").alias("band"), "class", "slots").repartition("band").sortWithinPartitions("band", "class")
    agreeing = int(SLOTS * (percent / 100 - 0.27))
    likely = linked_groups(buckets, _likely(agreeing))

    members = staged(classes.join(likely, F.col("class") == likely["id"]).select(classes["id"], "class", "component", "n_shingles"), "members")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.col("class"), F.col("parts")).cast("int")
    # of a group in parts, each pair of parts is a block, and a member goes to the blocks of its own part
    pairs = F.expr("transform(sequence(0, parts - 1), x -> struct(least(x, part) as a, greatest(x, part) as b))")
    placed = (
        members.join(sizes, "component")
        .withColumn("part", part)
        .withColumn("pair", F.explode(pairs))
        .select("id", "class", F.xxhash64("component", "pair.a", "pair.b").alias("block"))
    )
    placed = staged(placed, "blocks")
    blocks = joined(texts, placed, "id").select("block", "class", "text").repartition("block").sortWithinPartitions("block", "class")
    groups = linked_groups(blocks, _verified(percent, 5))

    linked = classes.join(groups.withColumnRenamed("id", "class"), "class")
    lowest = linked.groupBy("component").agg(F.min("id").alias("lowest"))
    labels = linked.join(lowest, "component").select("class", "lowest")
    own = classes.select("class", F.col("id").alias("own")).join(labels, "class", "left")
    result = signed.select("id", "text_hash", "n_shingles", "class").join(own, "class", "left")
    component = F.when(F.col("id").isNull(), None).when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.coalesce("lowest", "own"))
    return result.select(
        F.col("id").alias(id),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
        "text_hash",
    )


def without_near_duplicates(df: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``df`` with one document of each group of near copies: that with the smallest id.

    Rows with a null id stay.  Of equal rows one stays.
    """
    found = near_duplicates(df, id, text, percent).where(F.col(id).isNotNull()).withColumnRenamed("text_hash", "_hash")
    found = staged(found, "near-copies")
    keys = found.groupBy(F.col(id).alias("_id"), "_hash").agg(F.min("component_id").alias("component"), F.count(F.lit(1)).alias("rows"))
    one = found.where("kept").groupBy(F.col("component_id").alias("component")).agg(F.min("_hash").alias("best"))
    judged = keys.join(one, "component", "left")
    stays = (F.col("_id") == F.col("component")) & F.col("_hash").eqNullSafe(F.col("best"))
    gone = staged(judged.where(~stays).select("_id", "_hash"), "removed")
    repeated = staged(judged.where(stays & (F.col("rows") > 1)).select("_id", "_hash"), "repeated")
    own = df.withColumns({"_id": F.col(id).cast("long"), "_hash": F.xxhash64(F.col(text).cast("string"))})
    left = joined(own, gone.unionByName(repeated), ["_id", "_hash"], "left_anti")
    if not repeated.isEmpty():
        left = left.unionByName(joined(own, repeated, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]))
    return left.select(*df.columns)
