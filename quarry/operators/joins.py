"""Joins with explicit null-key and name-clash rules.

SQL semantics by default: NULL keys match nothing.  ``null_safe=True`` makes
NULL match NULL.  Non-key columns present on both sides get suffixes, so no
duplicate names survive a join.  Spark picks broadcast or sort-merge by size
at run time (adaptive execution), and splits skewed partitions of sort-merge
joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.keyjoin import join_on_keys
from quarry.operators.ordering import with_row_index


def _suffixed(left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str]):
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lsel = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rsel = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    return left.select(*lsel), right.select(*rsel)


def _join(left, right, on, how, suffixes, null_safe):
    on = list(on)
    left, right = _suffixed(left, right, on, suffixes)
    if not null_safe:
        return left.join(right, on, how)
    cond = [left[k].eqNullSafe(right[k]) for k in on]
    joined = left.join(right, cond, how)
    keys = [F.coalesce(left[k], right[k]).alias(k) for k in on]
    rest = [left[c] for c in left.columns if c not in on] + [right[c] for c in right.columns if c not in on]
    return joined.select(*keys, *rest)


def inner_join(left: DataFrame, right: DataFrame, on: Sequence[str], suffixes=("_x", "_y"), null_safe=False) -> DataFrame:
    """Inner equi-join; duplicate keys multiply rows."""
    return _join(left, right, on, "inner", suffixes, null_safe)


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str], suffixes=("_x", "_y"), null_safe=False) -> DataFrame:
    """Every left row, with matching right rows or NULLs."""
    return _join(left, right, on, "left", suffixes, null_safe)


def outer_join(left: DataFrame, right: DataFrame, on: Sequence[str], suffixes=("_x", "_y"), null_safe=False) -> DataFrame:
    """Full outer join with one merged key column per key."""
    on = list(on)
    l2, r2 = _suffixed(left, right, on, suffixes)
    if null_safe:
        return _join(left, right, on, "full", suffixes, True)
    joined = l2.join(r2, [l2[k] == r2[k] for k in on], "full")
    keys = [F.coalesce(l2[k], r2[k]).alias(k) for k in on]
    rest = [l2[c] for c in l2.columns if c not in on] + [r2[c] for c in r2.columns if c not in on]
    return joined.select(*keys, *rest)


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str] | None = None, left_on=None, right_on=None) -> DataFrame:
    """Left rows with no match on the right (NULL keys never match).

    Spark keeps a left join followed by an IS NULL test as an outer join; this
    states the anti join directly.
    """
    if on is not None:
        return left.join(right.select(*on), list(on), "left_anti")
    cond = [left[a] == right[b] for a, b in zip(left_on, right_on)]
    return left.join(right.select(*right_on), cond, "left_anti")


def compare_to_parent(
    df: DataFrame, id: str, parent_id: str, value: str, parent_value: str = "parent_value"
) -> DataFrame:
    """Rows whose ``value`` is strictly greater than their parent row's.

    Rows without a parent, with a parent id that matches no row, or with a
    NULL on either side drop out.  A self equi-join with a residual condition.
    """
    child = df.alias("c")
    parent = df.select(F.col(id).alias("_pid"), F.col(value).alias(parent_value)).alias("p")
    return child.join(
        parent, (F.col(f"c.{parent_id}") == F.col("p._pid")) & (F.col(f"c.{value}") > F.col(f"p.{parent_value}")), "inner"
    ).drop("_pid")


def concat_columns(
    left: DataFrame, right: DataFrame, left_order: Sequence[str], right_order: Sequence[str], pos: str = "pos"
) -> DataFrame:
    """Put two tables side by side by position, padding the shorter with NULLs.

    Positions are dense 0-based ranks in each side's order; a full outer join
    on position pairs them.  Column names must not clash (rename first).
    """
    li = with_row_index(left, left_order, name=pos)
    ri = with_row_index(right, right_order, name=pos)
    joined = li.join(ri, li[pos] == ri[pos], "full")
    rest = [li[c] for c in li.columns if c != pos] + [ri[c] for c in ri.columns if c != pos]
    return joined.select(F.coalesce(li[pos], ri[pos]).alias(pos), *rest)


def swap_adjacent(
    df: DataFrame, order_by: Sequence[str], partition_by: Sequence[str] = (), seat: str = "seat", new_seat: str = "new_seat"
) -> DataFrame:
    """Swap positions 1<->2, 3<->4, ... within each group; an odd last position stays.

    Positions are 1-based in ``order_by`` order (``with_row_index``), so ids
    need not be dense.  The group sizes come from a partial aggregate.
    """
    seated = with_row_index(df, order_by, name=seat, partition_by=partition_by, start=1)
    sizes = seated.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("_qsize")) if partition_by else None
    if sizes is not None:
        seated = join_on_keys(seated, sizes, partition_by)
    else:
        seated = seated.withColumn("_qsize", F.lit(df.count()))
    s = F.col(seat)
    swapped = (
        F.when((s % 2 == 1) & (s == F.col("_qsize")), s).when(s % 2 == 1, s + 1).otherwise(s - 1)
    )
    return seated.withColumn(new_seat, swapped).drop("_qsize")
