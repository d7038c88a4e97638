"""Sorts, limits, top-k and global positions.

Global positions (``with_row_index``) are computed the way ``zipWithIndex``
does it, but on DataFrames: range-partition by the sort key, sort within
partitions, materialize once to the shared checkpoint folder, count rows per
partition, and add each partition's offset to the row's number within its
partition.  There is one shuffle, no single-partition window, and only one
row per partition reaches a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.keyjoin import join_on_keys
from quarry.session import shared_dir

ColumnLike = Column | str


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _asc(c: ColumnLike) -> Column:
    """A plain column name sorts ascending with nulls first; a Column keeps its own order."""
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def _buckets(df: DataFrame, num_buckets: int | None) -> int:
    if num_buckets:
        return int(num_buckets)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_row_index(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    name: str = "row_index",
    partition_by: Sequence[str] = (),
    start: int = 0,
    num_buckets: int | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the dense position of each row in ``order_by`` order (0-based by default).

    With ``partition_by``, positions restart in each group.  ``order_by``
    should be unique (within the group); ties get distinct positions in an
    unspecified order.  Strings sort ascending with nulls first; pass
    ``F.col(x).desc()`` and the like for other orders.  With ``keep``, only
    those columns and ``partition_by`` stay; the others are sorted by but not
    written.

    Materializes the range-partitioned input once (``checkpoint``), because the
    per-partition counts and the rows must see the same partitions.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(k).asc_nulls_first() for k in partition_by] + [_asc(c) for c in order_by]
    n = _buckets(df, num_buckets)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    if keep is not None:
        ranged = ranged.select(*dict.fromkeys([*partition_by, *keep]))
    ranged = ranged.checkpoint(eager=True)
    tagged = ranged.withColumn("_qb", F.spark_partition_id()).withColumn(
        "_qn", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = tagged.groupBy("_qb").agg(F.count(F.lit(1)).alias("_qc"))
    offsets = counts.select(
        "_qb",
        F.coalesce(
            F.sum("_qc").over(Window.orderBy("_qb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_qo"),
    )
    # one row per range bucket: its size is bounded by num_buckets, not by the data
    indexed = tagged.join(F.broadcast(offsets), "_qb").withColumn("_qi", F.col("_qo") + F.col("_qn"))
    if partition_by:
        firsts = indexed.groupBy(*partition_by).agg(F.min("_qi").alias("_qf"))
        indexed = join_on_keys(indexed, firsts, partition_by).withColumn("_qi", F.col("_qi") - F.col("_qf"))
    return indexed.withColumn(name, F.col("_qi") + F.lit(start)).drop("_qb", "_qn", "_qo", "_qi", "_qf")


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Total sort; missing values sort last in either direction."""
    flags = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(by, flags)]
    return df.orderBy(*order)


def _numbered(top: DataFrame, order: Sequence[Column], pos: str) -> DataFrame:
    # ``top`` holds at most k rows, so the window below runs over k rows only
    return top.withColumn(pos, F.row_number().over(Window.orderBy(*order)))


def head(df: DataFrame, order_by: Sequence[ColumnLike], n: int = 5, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1..n in ``pos``."""
    order = [_asc(c) for c in order_by]
    return _numbered(df.orderBy(*order).limit(n), order, pos)


def _reverse(c: ColumnLike) -> Column:
    if isinstance(c, str):
        return F.col(c).desc_nulls_last()
    raise TypeError("tail() takes column names so that it can reverse their order")


def tail(df: DataFrame, order_by: Sequence[str], n: int = 5, pos: str = "pos") -> DataFrame:
    """The last ``n`` rows in ``order_by`` order, numbered 1..n in forward order."""
    last = df.orderBy(*[_reverse(c) for c in order_by]).limit(n)
    return _numbered(last, [_asc(c) for c in order_by], pos)


def first_n_distinct(
    df: DataFrame, key: str, n: int, ascending: bool = True, pos: str = "pos"
) -> DataFrame:
    """Rows of the ``n`` smallest (or largest) distinct ``key`` values, one row per key.

    Rows sharing a key must be copies of each other.  The ``n`` keys come
    from a key-only aggregate (each task sends one row per key it holds) and
    a top-n; those few keys are broadcast to a semi join, and ``distinct()``
    then collapses their copies inside each task, so even a key copied into a
    large share of the rows never gathers in one task.
    """
    order = F.col(key).asc() if ascending else F.col(key).desc()
    keys = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_qc"))
    top_keys = keys.orderBy(order).limit(n).select(key)
    # at most n keys
    rows = df.join(F.broadcast(top_keys), key, "left_semi").distinct()
    return _numbered(rows, [F.col(key).asc()], pos)


def _mean(value: str):
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def top_k_groups(
    df: DataFrame, key: str, value: str, agg: str = "sum", k: int = 5, metric: str | None = None,
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` groups with the largest ``agg`` of ``value``; ties by key ascending.

    A mean is the sum over the count, so that groups of equal decimals tie
    whatever order their rows came in.
    """
    metric = metric or f"{agg}_{value}"
    fn = {"sum": F.sum, "mean": _mean, "avg": _mean, "count": F.count, "max": F.max, "min": F.min}[agg]
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(fn(value).alias(metric))
    order = [F.col(metric).desc_nulls_last(), F.col(key).asc()]
    top = grouped.where(F.col(metric).isNotNull()).orderBy(*order).limit(k)
    return _numbered(top, order, rank).select(rank, key, metric)


def row_at_max(df: DataFrame, value: str, order_by: Sequence[str] = ()) -> DataFrame:
    """The first row holding the maximum of ``value`` (ties by ``order_by`` ascending)."""
    return df.where(F.col(value).isNotNull()).orderBy(
        F.col(value).desc(), *[F.col(c).asc_nulls_last() for c in order_by]
    ).limit(1)


def nth_highest(df: DataFrame, value: str, n: int, out: str | None = None) -> DataFrame:
    """The ``n``-th highest distinct non-null value; always exactly one row.

    NULL when ``n <= 0`` or fewer than ``n`` distinct values exist.  Distinct
    values are collapsed inside each task first, so a value shared by very
    many rows moves one row per task; then a top-n picks the ``n`` largest.
    """
    out = out or value
    spark = df.sparkSession
    dtype = df.schema[value].dataType
    if n <= 0:
        return spark.range(1).select(F.lit(None).cast(dtype).alias(out))
    distinct = df.where(F.col(value).isNotNull()).select(value).distinct()
    top = distinct.orderBy(F.col(value).desc()).limit(n)
    return top.agg(F.when(F.count(F.lit(1)) == n, F.min(value)).alias(out))


def second_highest(df: DataFrame, value: str, out: str | None = None) -> DataFrame:
    """The second-highest distinct value, or one NULL row."""
    return nth_highest(df, value, 2, out)
