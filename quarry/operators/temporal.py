"""Joins on time: the latest row before, totals over a stretch of time, and pairs within one.

The first two sort both tables together and carry what was seen last, or the
running total, along the sorted rows.  As in ``quarry.operators.sequences``, the
rows of a key are cut into chunks and one row per chunk carries state to later
ones, so one key may hold most of the rows and no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import wall_seconds
from quarry.operators.keyjoin import join_on_keys
from quarry.operators.ordering import with_row_index
from quarry.operators.sequences import CHUNK_ROWS, _chunk, _in_chunk, _over_chunks


def _side(df: DataFrame, keys: Sequence[str], time: Column, side: int, **columns: Column) -> DataFrame:
    named = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    return df.select(*named, time.alias("_at"), F.lit(side).alias("_side"), *(c.alias(n) for n, c in columns.items()))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    ties: Sequence[str] = (),
    or_same_time: bool = False,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Every left row with the latest right row of its key before it, or NULLs.

    Of right rows with the same time, the one with the greatest ``ties`` counts.
    Right rows at the left row's own time count only with ``or_same_time``.  Right
    rows with a NULL key or time match nothing.  The result has the columns of
    ``left`` and those of ``right`` but for ``on``; their names may not clash.
    """
    added = [c for c in right.columns if c not in on]
    if clash := set(added) & set(left.columns):
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    keys = [f"_k{i}" for i in range(len(on))]
    usable = right.where(" and ".join(f"`{c}` is not null" for c in [*on, right_time]))
    order = {f"_t{i}": F.col(t) for i, t in enumerate(ties)}
    before, after = (1, 0) if or_same_time else (0, 1)
    rows = _side(left, on, F.col(left_time), before, _left=F.struct(*left.columns), _hash=F.xxhash64(*left.columns)).unionByName(
        _side(usable, on, F.col(right_time), after, _right=F.struct(*added), **order), allowMissingColumns=True
    )
    numbered = with_row_index(
        rows, ["_at", "_side", *order, "_hash"], name="_pos", partition_by=keys, start=1, keep=["_left", "_right"]
    ).withColumn("_chunk", _chunk("_pos", chunk_rows))
    so_far = _in_chunk(keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = numbered.withColumn("_near", F.last("_right", ignorenulls=True).over(so_far)).where(F.col("_left").isNotNull())
    lasts = numbered.groupBy(*keys, "_chunk").agg(F.max_by("_right", F.when(F.col("_right").isNotNull(), F.col("_pos"))).alias("_last"))
    carried = lasts.select(*keys, "_chunk", F.last("_last", ignorenulls=True).over(_over_chunks(keys)).alias("_far"))
    found = join_on_keys(local, carried, [*keys, "_chunk"]).withColumn("_found", F.coalesce("_near", "_far"))
    return found.select("_left.*", *(F.col("_found")[c].alias(c) for c in added))


def interval_totals(
    left: DataFrame,
    right: DataFrame,
    start: Column,
    end: Column,
    time: str,
    sums: Sequence[str],
    on: Sequence[str] = (),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """For every left row, the sums of right columns over the right rows with ``start <= time < end``.

    A sum over a stretch of time is the running total at its end less that at
    its start, so the work doesn't grow with the number of rows in a stretch.
    Left rows must be distinct.  Sums are 0 where nothing lies in the stretch or an
    end of it is NULL; right rows without a time count nowhere.
    """
    keys = [f"_k{i}" for i in range(len(on))]
    row = F.struct(*left.columns)
    ends = [_side(left, on, at, 0, _left=row, _sign=F.lit(sign)) for at, sign in ((start, -1), (end, 1))]
    values = {f"_v{i}": F.col(c).cast("decimal(38,6)") for i, c in enumerate(sums)}
    points = _side(right.where(F.col(time).isNotNull()), on, F.col(time), 1, **values)
    rows = ends[0].unionByName(ends[1]).unionByName(points, allowMissingColumns=True)
    numbered = with_row_index(
        rows.withColumn("_hash", F.xxhash64("_left", *values)), ["_at", "_side", "_hash"], name="_pos", partition_by=keys,
        start=1, keep=["_at", "_left", "_sign", *values],
    ).withColumn("_chunk", _chunk("_pos", chunk_rows))
    so_far = _in_chunk(keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = numbered.select("*", *(F.sum(v).over(so_far).alias(f"{v}near") for v in values)).where(F.col("_left").isNotNull())
    chunks = numbered.groupBy(*keys, "_chunk").agg(*(F.sum(v).alias(v) for v in values))
    carried = chunks.select(*keys, "_chunk", *(F.sum(v).over(_over_chunks(keys)).alias(f"{v}far") for v in values))
    met = join_on_keys(local, carried, [*keys, "_chunk"])

    def total(v: str) -> Column:
        running = F.coalesce(f"{v}near", F.lit(0)) + F.coalesce(f"{v}far", F.lit(0))
        return F.when(F.count("_at") == 2, F.sum(running * F.col("_sign"))).otherwise(0)

    kinds = dict(right.dtypes)
    totals = met.groupBy("_left").agg(*(total(v).alias(v) for v in values))
    return totals.select("_left.*", *(F.col(v).cast("long" if kinds[c] in ("int", "bigint") else "decimal(38,6)").alias(c) for v, c in zip(values, sums)))


def interval_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], start: Column, end: Column, time: str, bucket_seconds: int = 3600
) -> DataFrame:
    """Pairs of left and right rows with equal keys and ``start <= time < end``.

    Time is cut into buckets.  A left row goes to every bucket that its stretch
    touches and a right row to its own one only, so each pair is found once.  A
    key with most of the rows is spread over its buckets; choose buckets about as
    long as the stretches.  NULL keys and times match nothing.  Columns other than
    ``on`` may not have names that clash.
    """
    if clash := set(left.columns) & set(right.columns) - set(on):
        raise ValueError(f"columns on both sides: {sorted(clash)}")

    def bucket(at: Column) -> Column:
        return F.floor(wall_seconds(at) / bucket_seconds)

    touched = left.withColumn("_start", start).withColumn("_end", end).where("_start < _end")
    touched = touched.withColumn("_bucket", F.explode(F.sequence(bucket(F.col("_start")), bucket(F.col("_end")))))
    met = touched.join(right.withColumn("_bucket", bucket(F.col(time))), [*on, "_bucket"])
    return met.where((F.col(time) >= F.col("_start")) & (F.col(time) < F.col("_end"))).drop("_bucket", "_start", "_end")
