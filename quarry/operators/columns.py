"""Projections, derived columns and row filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType

from quarry.operators import aggregates

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def select_columns(df: DataFrame, cols: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Project columns; a mapping ``{source: alias}`` also renames.  Names may hold any character."""
    if isinstance(cols, Mapping):
        return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in cols.items()])
    return df.select(*[F.col(f"`{c}`") for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; an unknown name is an error rather than silently ignored."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return df.drop(*cols)


def slice_columns(df: DataFrame, first: str, last: str) -> DataFrame:
    """Keep the columns from ``first`` through ``last`` in table order, both included."""
    i, j = df.columns.index(first), df.columns.index(last)
    return df.select(*[F.col(f"`{c}`") for c in df.columns[i : j + 1]])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(dict(exprs))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where ``predicate`` is true (NULL counts as false)."""
    return df.where(predicate)


def scale_columns(df: DataFrame, factor: int, exclude: Sequence[str] = ()) -> DataFrame:
    """Multiply every integer column by ``factor`` (widened to BIGINT); other types stay as they are."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, _INTEGRAL) and f.name not in exclude:
            out.append((F.col(f"`{f.name}`").cast("long") * F.lit(factor)).alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)


def rows_at_statistic(df: DataFrame, col: str, stat: str = "min", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``col`` equals the column's minimum, maximum or exact median.

    An interpolated median may fall between values and match no row.  The
    statistic is a one-row result, broadcast to a semi join.
    """
    if stat in ("min", "max"):
        value = df.agg((F.min if stat == "min" else F.max)(col).alias("_s"))
    elif stat == "median":
        value = aggregates.median(df, col, out="_s", tiebreak=tiebreak)
    else:
        raise ValueError(f"stat must be min, max or median, not {stat!r}")
    return df.join(F.broadcast(value), F.col(col) == F.col("_s"), "left_semi")
