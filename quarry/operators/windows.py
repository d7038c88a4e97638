"""Ranking, runs, per-group maxima, shares and first-row-per-key.

A window partitioned by a key sends every row of that key to one task, so a
key holding a third of the data becomes one huge task.  These operators avoid
that: ranks come from the distinct values, per-group maxima from a partial
aggregate, and first rows from a rank limit that Spark applies before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.keyjoin import join_on_keys
from quarry.operators.ordering import with_row_index


def dense_rank(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "rank", descending: bool = True) -> DataFrame:
    """Dense rank of ``value`` (highest first by default): ties share a rank, no gaps.

    Rows with a NULL value are dropped.  The rank is computed on the distinct
    ``(by, value)`` pairs with ``with_row_index`` and joined back, so neither
    a global window nor a hot group lands in one task.
    """
    rows = df.where(F.col(value).isNotNull())
    distinct = rows.select(*by, value).distinct()
    order = [F.col(value).desc()] if descending else [F.col(value).asc()]
    ranks = with_row_index(distinct, order, name=name, partition_by=by, start=1)
    return join_on_keys(rows, ranks.select(*by, value, name), [*by, value])


def consecutive_values(df: DataFrame, id: str, value: str, n: int = 3, out: str | None = None) -> DataFrame:
    """Distinct values held at ``n`` consecutive ids (k, k+1, ..., k+n-1).

    A gap in ids or a NULL breaks the run.  Written as equi-joins on
    ``(id, value)`` with the id shifted, so hot values spread across tasks by
    id instead of collecting in one window partition.  Ids must be unique.
    """
    out = out or value
    base = df.where(F.col(id).isNotNull() & F.col(value).isNotNull()).select(id, value)
    runs = base
    for k in range(1, n):
        shifted = base.select((F.col(id) - k).alias(id), F.col(value))
        runs = runs.join(shifted, [id, value], "left_semi")
    return runs.select(F.col(value).alias(out)).distinct()


def top_per_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every row tied for its group's maximum of ``value``.

    NULL keys and values are excluded.  The maxima come from a partial
    aggregate and are joined back on ``(keys, value)``.
    """
    rows = df.where(F.col(value).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    maxima = rows.groupBy(*keys).agg(F.max(value).alias(value))
    return rows.join(maxima, [*keys, value], "left_semi")


def share_within_group(df: DataFrame, keys: Sequence[str], category: str, out: str = "share") -> DataFrame:
    """Each category's fraction of the rows of its group; absent pairs give no row.

    The window runs over the per-(group, category) counts, not over rows.
    """
    counts = df.groupBy(*keys, category).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(*keys))
    return counts.select(*keys, category, (F.col("_n") / total).alias(out))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """The first row of each key in ``order_by`` order; NULL keys are equal to each other.

    Column names sort ascending with NULLs last; pass Columns for other
    orders.  ``row_number() = 1`` lets Spark keep one row per key in each
    partition before the shuffle, so a hot key moves one row per task.
    """
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_qrn", F.row_number().over(w)).where(F.col("_qrn") == 1).drop("_qrn")
