"""Per-key sequence operators over a long table ``(key..., pos, value)``.

Each operator answers a question about every key's ordered sequence at once,
with windows, equi-joins and aggregates; no per-row solver runs in Python.
``pos`` orders a key's rows and must be unique within the key (positions can
be made with ``with_row_index(..., partition_by=keys)``).  NULL values are
dropped first, and a key without rows is absent from the result.

A window partitioned by the key alone would put one key's whole sequence in
one task.  The running-state operators (gains, best runs, interval merging,
nesting) therefore cut each sequence into chunks of at most ``chunk_rows``
positions: windows run within a chunk, a small window over the chunks of a key
carries state from earlier chunks (one row per chunk), and the carried value
is joined back where rows need it.  A key holding a third of all rows is then
spread over many tasks.  Operators that only need counts or first positions
(pairs, duplicates, multisets, leave-one-out products) use aggregates and
joins, which combine a hot key inside each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.keyjoin import join_on_keys

Keys = str | Sequence[str]

# Largest number of positions of one key handled by a single window partition.
CHUNK_ROWS = 100_000


def _keys(key: Keys) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _chunk(pos: str, chunk_rows: int) -> Column:
    """Chunk number of a 1-based position: positions 1..chunk_rows are chunk 0, and so on."""
    return F.floor((F.col(pos) - F.lit(1)) / F.lit(chunk_rows)).cast("long")


def _in_chunk(keys: list[str]) -> Window:
    return Window.partitionBy(*keys, "_chunk")


def _over_chunks(keys: list[str]) -> Window:
    """Earlier chunks of the same key; one row per chunk, so small."""
    return Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)


def complement_pair(df: DataFrame, key: Keys, pos: str, value: str, target) -> DataFrame:
    """Per key, the earliest ``j`` with some ``i < j`` and ``value_i + value_j = target``,
    and the latest such ``i``.  Columns: keys, ``first_pos`` (i), ``second_pos`` (j).

    The earliest position of each (key, value) is joined to the rows on
    ``target - value``; duplicates of a value cannot multiply rows.
    """
    keys = _keys(key)
    rows = df.where(F.col(value).isNotNull()).select(*keys, pos, value)
    need = rows.withColumn("_need", F.lit(target) - F.col(value))
    firsts = rows.groupBy(*keys, value).agg(F.min(pos).alias("_first")).withColumnRenamed(value, "_need")
    seconds = (
        need.join(firsts, [*keys, "_need"])
        .where(F.col(pos) > F.col("_first"))
        .groupBy(*keys)
        .agg(F.min(pos).alias("second_pos"))
    )
    second_rows = seconds.join(need.select(*keys, F.col(pos).alias("second_pos"), "_need"), [*keys, "second_pos"])
    partners = rows.select(*keys, F.col(value).alias("_need"), F.col(pos).alias("_i"))
    return (
        second_rows.join(partners, [*keys, "_need"])
        .where(F.col("_i") < F.col("second_pos"))
        .groupBy(*keys, "second_pos")
        .agg(F.max("_i").alias("first_pos"))
        .select(*keys, "first_pos", "second_pos")
    )


def has_duplicates(df: DataFrame, key: Keys, value: str, out: str = "has_duplicates") -> DataFrame:
    """Does any non-null value occur twice within the key?"""
    keys = _keys(key)
    return df.groupBy(*keys).agg((F.count(value) > F.count_distinct(value)).alias(out))


def max_gain(
    df: DataFrame, key: Keys, pos: str, value: str, out: str = "max_gain", chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Largest ``value_j - value_i`` over ``i < j`` per key; 0 when there is no rise.

    Per chunk: its minimum, maximum and best rise inside it.  Across chunks, a
    rise ends in a later chunk at its maximum and starts at the minimum of all
    earlier chunks.
    """
    keys = _keys(key)
    rows = df.where(F.col(value).isNotNull()).select(*keys, pos, value).withColumn("_chunk", _chunk(pos, chunk_rows))
    running = _in_chunk(keys).orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("_gain", F.col(value) - F.min(value).over(running))
    chunks = local.groupBy(*keys, "_chunk").agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.max("_gain").alias("_best")
    )
    carried = chunks.withColumn("_prev_lo", F.min("_lo").over(_over_chunks(keys)))
    best = F.greatest(F.col("_best"), F.col("_hi") - F.col("_prev_lo"))
    return carried.groupBy(*keys).agg(F.max(best).alias(out))


def max_contiguous_sum(
    df: DataFrame, key: Keys, pos: str, value: str, out: str = "best_run", chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Best sum over a non-empty run of consecutive rows per key (may be negative).

    With prefix sums ``C`` (the empty prefix counts 0), the best run ending at
    row j is ``C_j`` minus the smallest earlier prefix.  Per chunk: its total,
    the largest and smallest local prefix and the best run inside it; across
    chunks, the offset (earlier totals) and the smallest earlier prefix are
    carried, so no row needs to see another chunk.
    """
    keys = _keys(key)
    rows = df.where(F.col(value).isNotNull()).select(*keys, pos, value).withColumn("_chunk", _chunk(pos, chunk_rows))
    w = _in_chunk(keys).orderBy(pos)
    local = rows.withColumn("_lc", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = local.withColumn("_lmin", F.min("_lc").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    chunks = local.groupBy(*keys, "_chunk").agg(
        F.sum(value).alias("_total"),
        F.max("_lc").alias("_pmax"),
        F.min("_lc").alias("_pmin"),
        F.max(F.col("_lc") - F.col("_lmin")).alias("_inner"),
    )
    with_offset = chunks.withColumn("_off", F.coalesce(F.sum("_total").over(_over_chunks(keys)), F.lit(0)))
    carried = with_offset.withColumn("_m", F.min(F.col("_off") + F.col("_pmin")).over(_over_chunks(keys)))
    lowest = F.least(F.lit(0), F.coalesce(F.col("_m"), F.lit(0)))
    best = F.greatest(F.col("_off") + F.col("_pmax") - lowest, F.col("_inner"))
    return carried.groupBy(*keys).agg(F.max(best).alias(out))


def merge_intervals(
    df: DataFrame, key: Keys, start: str, end: str, out_start: str = "span_start", out_end: str = "span_end",
    count: str = "events", chunk_rows: int = CHUNK_ROWS, sums: Sequence[str] = (),
) -> DataFrame:
    """Merge overlapping or touching closed intervals per key into maximal spans, adding up the columns ``sums``.

    Sorted by start, a row opens a new span when its start is after every
    earlier end; each row belongs to the span of the latest opening row at or
    before it.  The earlier ends and openings of previous chunks are carried
    as one row per chunk.
    """
    from quarry.operators.ordering import with_row_index

    keys = _keys(key)
    rows = df.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        *keys, start, end, *sums, F.monotonically_increasing_id().alias("_tb")
    )
    # the tiebreak lets range buckets split many identical intervals; their order does not matter
    ordered = with_row_index(rows, [start, end, "_tb"], name="_pos", partition_by=keys, start=1).drop("_tb")
    chunked = ordered.withColumn("_chunk", _chunk("_pos", chunk_rows))
    w = _in_chunk(keys).orderBy("_pos")
    local = chunked.withColumn("_lend", F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    ends = chunked.groupBy(*keys, "_chunk").agg(F.max(end).alias("_cend"))
    carry_end = ends.select(*keys, "_chunk", F.max("_cend").over(_over_chunks(keys)).alias("_pend"))
    flagged = join_on_keys(local, carry_end, [*keys, "_chunk"])
    prev = F.greatest(F.col("_lend"), F.col("_pend"))
    flagged = flagged.withColumn("_open", prev.isNull() | (F.col(start) > prev))
    opening = F.when(F.col("_open"), F.col("_pos"))
    flagged = flagged.withColumn("_lopen", F.max(opening).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    opens = flagged.groupBy(*keys, "_chunk").agg(F.max(opening).alias("_copen"))
    carry_open = opens.select(*keys, "_chunk", F.max("_copen").over(_over_chunks(keys)).alias("_popen"))
    spans = join_on_keys(flagged, carry_open, [*keys, "_chunk"]).withColumn(
        "_span", F.coalesce(F.col("_lopen"), F.col("_popen"))
    )
    return spans.groupBy(*keys, "_span").agg(
        F.min(start).alias(out_start), F.max(end).alias(out_end), F.count(F.lit(1)).alias(count), *(F.sum(c).alias(c) for c in sums)
    ).drop("_span")


def leave_one_out_product(df: DataFrame, key: Keys, value: str, out: str = "product") -> DataFrame:
    """For every row, the product of ``value`` over the other rows of its key (1 when alone).

    Per key: the product of the non-zero values and the number of zeros,
    joined back (NULL keys form one group); then zero cases by rule, others
    by division.  DOUBLE
    arithmetic: integer products are exact up to 2**53.
    """
    keys = _keys(key)
    rows = df.where(F.col(value).isNotNull())
    stats = rows.groupBy(*keys).agg(
        F.count_if(F.col(value) == 0).alias("_z"),
        F.coalesce(F.product(F.when(F.col(value) != 0, F.col(value).cast("double"))), F.lit(1.0)).alias("_p"),
    )
    joined = join_on_keys(rows, stats, keys)
    v = F.col(value).cast("double")
    result = (
        F.when(F.col(value) == 0, F.when(F.col("_z") == 1, F.col("_p")).otherwise(F.lit(0.0)))
        .when(F.col("_z") > 0, F.lit(0.0))
        .otherwise(F.col("_p") / v)
    )
    return joined.withColumn(out, result).drop("_z", "_p")


def multiset_match(
    left: DataFrame, right: DataFrame, key: Keys, item: str, weight: str | None = None, out: str = "same"
) -> DataFrame:
    """Per key present on either side: do both sides hold the same items with the same counts?

    Left rows count +1 (or ``+weight``), right rows -1; the key matches when
    every item's total is 0.
    """
    keys = _keys(key)
    w = F.col(weight) if weight else F.lit(1)
    signed = left.select(*keys, item, w.cast("long").alias("_w")).unionByName(
        right.select(*keys, item, (-w).cast("long").alias("_w"))
    )
    totals = signed.groupBy(*keys, item).agg(F.sum("_w").alias("_t"))
    return totals.groupBy(*keys).agg(F.bool_and(F.col("_t") == 0).alias(out))


def group_by_multiset(df: DataFrame, id: str, item: str) -> DataFrame:
    """Group records holding the same items with the same counts, in any order.

    Each record's canonical multiset is the sorted array of ``(item, count)``
    pairs, so its size is bounded by the distinct items of the record, not by
    its rows.  Columns: ``id``, ``group_id`` (smallest id of the group),
    ``group_size``, ``items`` (rows of the record).
    """
    counts = df.groupBy(id, item).agg(F.count(F.lit(1)).alias("_n"))
    baskets = counts.groupBy(id).agg(
        F.array_sort(F.collect_list(F.struct(F.col(item).alias("i"), F.col("_n").alias("n")))).alias("_basket"),
        F.sum("_n").alias("items"),
    )
    groups = baskets.groupBy("_basket").agg(F.min(id).alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return baskets.join(groups, "_basket").select(id, "group_id", "group_size", "items")


def balanced_nesting(
    df: DataFrame, key: Keys, pos: str, kind: str, is_open: str, out: str = "valid", chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Per key: are typed open and close events properly nested, like brackets?

    Depth is a running sum of +1 for opens and -1 for closes (carried across
    chunks).  An open sits at the depth after it, a close at the depth before
    it.  While the depth stays at or above 0, the events of one level
    alternate open, close, open, close, so the k-th close of a level matches
    its k-th open; positions within (key, level) come from range buckets.
    Valid when the depth never drops below 0, ends at 0, and every close
    matches an open of its kind.
    """
    from quarry.operators.ordering import with_row_index

    keys = _keys(key)
    rows = df.where(F.col(is_open).isNotNull() & F.col(kind).isNotNull()).select(*keys, pos, kind, is_open)
    delta = F.when(F.col(is_open), 1).otherwise(-1)
    chunked = rows.withColumn("_delta", delta).withColumn("_chunk", _chunk(pos, chunk_rows))
    w = _in_chunk(keys).orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.withColumn("_ld", F.sum("_delta").over(w))
    totals = chunked.groupBy(*keys, "_chunk").agg(F.sum("_delta").alias("_t"))
    offsets = totals.select(*keys, "_chunk", F.coalesce(F.sum("_t").over(_over_chunks(keys)), F.lit(0)).alias("_off"))
    depth = join_on_keys(local, offsets, [*keys, "_chunk"]).withColumn("_d", F.col("_off") + F.col("_ld"))
    shape = depth.groupBy(*keys).agg(((F.min("_d") >= 0) & (F.sum("_delta") == 0)).alias("_shape"))
    leveled = depth.select(
        *keys, pos, kind, is_open, F.when(F.col(is_open), F.col("_d")).otherwise(F.col("_d") + 1).alias("_lvl")
    )
    numbered = with_row_index(leveled, [pos], name="_i", partition_by=[*keys, "_lvl"])
    pair = F.floor(F.col("_i") / 2).cast("long").alias("_pair")
    opens = numbered.where(F.col(is_open)).select(*keys, "_lvl", pair, F.col(kind).alias("_okind"), (F.col("_i") % 2).alias("_opar"))
    closes = numbered.where(~F.col(is_open)).select(*keys, "_lvl", pair, F.col(kind).alias("_ckind"), (F.col("_i") % 2).alias("_cpar"))
    matched = join_on_keys(closes, opens, [*keys, "_lvl", "_pair"], "left")
    ok = (F.col("_cpar") == 1) & (F.col("_opar") == 0) & (F.col("_okind") == F.col("_ckind"))
    close_ok = matched.groupBy(*keys).agg(F.bool_and(F.coalesce(ok, F.lit(False))).alias("_closes"))
    result = join_on_keys(shape, close_ok, keys, "left")
    return result.select(*keys, (F.col("_shape") & F.coalesce(F.col("_closes"), F.lit(True))).alias(out))


def longest_streak(
    df: DataFrame, key: Keys, pos: str, value: str, k: int, out: str = "longest", chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Longest run of consecutive rows in which all but at most ``k`` share one value.

    ``pos`` must be dense from 1 within the key.  For each value, ``g = pos -
    rank`` counts the other rows before a row; rows with equal ``g`` form a
    block of consecutive equal values (one aggregate row per block).  Blocks
    whose ``g`` lie within ``k`` of each other fit in one run, which ``k``
    exceptions then extend, never beyond the key's length.  The frame over
    ``g`` runs within chunks of ``g``; each chunk also receives the blocks of
    the ``k`` values of ``g`` just before it as read-only context.
    """
    from quarry.operators.ordering import with_row_index

    keys = _keys(key)
    rows = df.where(F.col(value).isNotNull()).select(*keys, pos, value)
    ranked = with_row_index(rows, [pos], name="_r", partition_by=[*keys, value], start=1)
    blocks = ranked.groupBy(*keys, value, (F.col(pos) - F.col("_r")).alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    home = F.floor(F.col("_g") / F.lit(chunk_rows)).cast("long")
    next_start = (home + 1) * F.lit(chunk_rows)
    # a block near the end of its chunk is also context for the next chunk
    targets = F.when(
        F.col("_g") >= next_start - F.lit(k),
        F.array(F.struct(home.alias("c"), F.lit(False).alias("halo")), F.struct((home + 1).alias("c"), F.lit(True).alias("halo"))),
    ).otherwise(F.array(F.struct(home.alias("c"), F.lit(False).alias("halo"))))
    placed = blocks.select(*keys, value, "_g", "_n", F.inline(targets))
    frame = Window.partitionBy(*keys, value, "c").orderBy("_g").rangeBetween(-k, 0)
    counted = placed.withColumn("_c", F.sum("_n").over(frame)).where(~F.col("halo"))
    best = counted.groupBy(*keys).agg(F.max("_c").alias("_m"), F.sum("_n").alias("_rows"))
    return best.select(*keys, F.least(F.col("_rows"), F.col("_m") + F.lit(k)).alias(out))


def longest_distinct_run(
    df: DataFrame, key: Keys, pos: str, value: str, out: str = "longest", chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Longest run of consecutive rows with pairwise different values.

    ``pos`` must be dense from 1 within the key.  A run ending at row j can
    start just after the latest earlier repeat of any value in it: the running
    maximum of each row's previous occurrence.  Previous occurrences come from
    ranks within (key, value) and an equi-join on the rank before; the running
    maximum is carried across chunks.
    """
    from quarry.operators.ordering import with_row_index

    keys = _keys(key)
    rows = df.where(F.col(value).isNotNull()).select(*keys, pos, value)
    ranked = with_row_index(rows, [pos], name="_r", partition_by=[*keys, value], start=1)
    earlier = ranked.select(*keys, value, (F.col("_r") + 1).alias("_r"), F.col(pos).alias("_prev"))
    linked = join_on_keys(ranked, earlier, [*keys, value, "_r"], "left").withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.lit(0))
    )
    chunked = linked.withColumn("_chunk", _chunk(pos, chunk_rows))
    running = _in_chunk(keys).orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.withColumn("_lstart", F.max("_prev").over(running))
    chunk_max = chunked.groupBy(*keys, "_chunk").agg(F.max("_prev").alias("_cmax"))
    carry = chunk_max.select(*keys, "_chunk", F.max("_cmax").over(_over_chunks(keys)).alias("_pstart"))
    starts = join_on_keys(local, carry, [*keys, "_chunk"])
    length = F.col(pos) - F.greatest(F.col("_lstart"), F.coalesce(F.col("_pstart"), F.lit(0)))
    return starts.groupBy(*keys).agg(F.max(length).alias(out))


def drop_nth_from_end(df: DataFrame, key: Keys, order_by: Sequence[str], n: int) -> DataFrame:
    """Remove each key's ``n``-th row counted from the end; a key with fewer rows keeps all.

    ``order_by`` sorts ascending with nulls first, and rows must be distinct.
    The ``n`` last rows of each key are found with a rank limit that Spark
    applies inside each task before the shuffle.  The row to remove meets the
    others on the key and a hash of the row, so long texts are no join keys and
    a key with very many rows is spread; whole rows are then compared.
    """
    keys = _keys(key)
    if n <= 0:
        return df
    reverse = [F.col(c).desc_nulls_last() for c in order_by]
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(*reverse))
    last_n = df.withColumn("_rn", rn).where(F.col("_rn") <= n)
    row, digest = F.struct(*df.columns), F.xxhash64(*df.columns).alias("_hash")
    target = last_n.where(F.col("_rn") == n).select(*keys, digest, row.alias("_dropped"))
    met = join_on_keys(df.select("*", digest), target, [*keys, "_hash"], "left")
    return met.where(~row.eqNullSafe(F.col("_dropped"))).select(*df.columns)


def positions(
    df: DataFrame, key: Keys, order_by: Sequence[Column | str], pos: str = "pos", keep: Sequence[str] | None = None
) -> DataFrame:
    """1-based position of each row within its key in ``order_by`` order.

    Uses range buckets over (key, order) rather than a window per key, so one
    key with most of the rows is still spread over many tasks.  ``keep`` names
    the columns to keep beside the key (default: all).
    """
    from quarry.operators.ordering import with_row_index

    return with_row_index(df, order_by, name=pos, partition_by=_keys(key), start=1, keep=keep)
