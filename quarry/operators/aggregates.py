"""Aggregations: profiles, totals, group statistics, exact and approximate
quantiles, and correlation.

Everything runs as Spark aggregates with partial (map-side) aggregation, so a
hot key is combined inside each task before the shuffle.  Exact quantiles read
order statistics through ``with_row_index`` instead of the ``percentile``
aggregate, whose final step holds every distinct value in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from quarry.functions.text import split_list
from quarry.operators.ordering import with_row_index

# Rows whose moments a task works out together.
MOMENT_ROWS = 2_000

_AGGS = {
    "sum": F.sum,
    "mean": F.avg,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "nunique": F.count_distinct,
    "std": F.stddev_samp,
}


def simple_type(field: StructField) -> str:
    """Lower-case simple type name; a timestamp without time zone reads as ``timestamp``."""
    if isinstance(field.dataType, TimestampNTZType):
        return "timestamp"
    return field.dataType.simpleString().lower()


def profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type, non-null count, row and column counts.

    A single pass computes every count; the result has one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i + 1).alias("position"),
                F.lit(simple_type(f)).alias("type"),
                F.col(f"_n{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.explode(entries).alias("e"), "_rows").select(
        "e.column", "e.position", "e.type", "e.non_null",
        F.col("_rows").alias("rows"), F.lit(len(fields)).alias("columns"),
    )


def aggregate(df: DataFrame, aggs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Whole-table aggregates: ``{"out": ("sum", "col"), ...}`` gives one row."""
    return df.agg(*[_AGGS[fn](col).alias(out) for out, (fn, col) in aggs.items()])


def subtotals(df: DataFrame, keys: Mapping[str, str], sums: Sequence[str]) -> DataFrame:
    """Sums for every combination of keys kept apart or totalled, from single groups to the grand total.

    ``keys`` maps each key to the name of its flag, true where the key is
    totalled, which tells a subtotal from the group of a NULL key.  Rows are added
    up by all keys first, so only those groups are repeated for each level.
    """
    groups = df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    flags = [(F.grouping(k) == 1).alias(flag) for k, flag in keys.items()]
    return groups.cube(*keys).agg(*flags, *[F.sum(c).alias(c) for c in sums])


def sum_product(df: DataFrame, a: str, b: str, out: str = "total") -> DataFrame:
    """Sum of ``a * b`` (revenue from price and quantity); 0 for no rows."""
    return df.agg(F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0)).alias(out))


def conditional_totals(df: DataFrame, predicate: Column, value: str) -> DataFrame:
    """Sum of ``value`` and count of rows where ``predicate`` holds (0, not NULL, for none)."""
    return df.agg(
        F.coalesce(F.sum(F.when(predicate, F.col(value))), F.lit(0)).alias("total"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("rows"),
    )


def count_unique(df: DataFrame, col: str, include_null: bool = False, out: str = "count") -> DataFrame:
    """Exact distinct count; with ``include_null`` a NULL counts as one more value."""
    base = F.count_distinct(F.col(col))
    if include_null:
        base = base + F.max(F.col(col).isNull().cast("int"))
    return df.agg(F.coalesce(base, F.lit(0)).alias(out))


def approx_count_unique(df: DataFrame, col: str, rsd: float = 0.01, out: str = "approx_count") -> DataFrame:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return df.agg(F.approx_count_distinct(col, rsd).alias(out))


def group_aggregate(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, tuple[str, str]], dropna: bool = True
) -> DataFrame:
    """Several aggregates per group; NULL keys are dropped when ``dropna``."""
    if dropna:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(*[_AGGS[fn](col).alias(out) for out, (fn, col) in aggs.items()])


def group_sum_numeric(df: DataFrame, keys: Sequence[str], dropna: bool = True) -> DataFrame:
    """Sum of every numeric non-key column per group; text columns are skipped."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in keys]
    return group_aggregate(df, keys, {c: ("sum", c) for c in numeric}, dropna)


def argmax_group(df: DataFrame, key: str, value: str, out: str = "total", agg: str = "sum") -> DataFrame:
    """The key with the largest total of ``value`` and that total; ties to the smallest key."""
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(_AGGS[agg](value).alias(out))
    return grouped.orderBy(F.col(out).desc_nulls_last(), F.col(key).asc()).limit(1)


def value_counts(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Frequency of each non-null value."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))


def most_frequent(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """The most common non-null value by rows; ties to the smallest value."""
    return value_counts(df, col, out).orderBy(F.col(out).desc(), F.col(col).asc()).limit(1)


def token_counts(df: DataFrame, col: str, token: str = "token", out: str = "count", keep_empty: bool = True) -> DataFrame:
    """Split list-like text into tokens and count each (one per occurrence)."""
    tokens = df.where(F.col(col).isNotNull()).select(F.explode(split_list(col)).alias(token))
    if not keep_empty:
        tokens = tokens.where(F.col(token) != "")
    return tokens.groupBy(token).agg(F.count(F.lit(1)).alias(out))


def mean_group_total(df: DataFrame, key: str, value: str) -> DataFrame:
    """Average over groups of the per-group sum; a group of NULLs totals 0 and still counts."""
    per_key = df.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0)).alias("_t"))
    return per_key.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("_t").alias("total"),
        F.try_divide(F.sum("_t").cast("double"), F.count(F.lit(1))).alias("mean"),
    )


def indicator_ratio(df: DataFrame, keys: Sequence[str], indicator: Column, out: str = "ratio") -> DataFrame:
    """Mean of a 0/1 ``indicator`` per group; NULL indicators leave the denominator."""
    return df.groupBy(*keys).agg(F.avg(indicator).alias(out))


def _quantile_exprs(n: int, probs: Sequence[float], names: Sequence[str]) -> tuple[list[int], list[Column]]:
    """Positions to read and the interpolation expressions over columns ``_i`` (position) and ``_v``."""
    wanted: set[int] = set()
    exprs = []
    for p, nm in zip(probs, names):
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        wanted.update((lo, hi))
        v_lo = F.max(F.when(F.col("_i") == lo, F.col("_v").cast("double")))
        v_hi = F.max(F.when(F.col("_i") == hi, F.col("_v").cast("double")))
        exprs.append((v_lo + (v_hi - v_lo) * F.lit(pos - lo)).alias(nm))
    return sorted(wanted), exprs


def _sorted_values(df: DataFrame, col: str, tiebreak: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Non-null values as ``_v`` plus a tiebreak, so that range buckets can split a
    value shared by very many rows (any tiebreak gives the same order statistics)."""
    values = df.where(F.col(col).isNotNull())
    if tiebreak:
        return values.select(F.col(col).alias("_v"), *tiebreak), ["_v", *tiebreak]
    return values.select(F.col(col).alias("_v"), F.monotonically_increasing_id().alias("_tb")), ["_v", "_tb"]


def exact_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str] | None = None, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Exact quantiles with linear interpolation (position ``p * (n - 1)``, 0-based).

    The values are numbered in sorted order with ``with_row_index`` and only
    the order statistics at the needed positions are read back, so no task
    ever holds all values.  ``tiebreak`` columns (unique together with the
    value, such as a key) let a much-repeated value spread over buckets.  One
    row, one DOUBLE column per probability.
    """
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    values, order = _sorted_values(df, col, tiebreak)
    indexed = with_row_index(values, order, name="_i")
    # counted from the materialized positions, not from another pass over the input
    n = indexed.count()
    if n == 0:
        return df.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(nm) for nm in names])
    wanted, exprs = _quantile_exprs(n, probs, names)
    return indexed.where(F.col("_i").isin(wanted)).agg(*exprs)


def median(df: DataFrame, col: str, out: str = "median", tiebreak: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated median."""
    return exact_quantiles(df, col, [0.5], [out], tiebreak)


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str] | None = None, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch): each result is a value of
    ``col`` whose rank is within ``n / accuracy`` of the exact rank."""
    names = list(names or [f"q{int(round(p * 100))}" for p in probs])
    q = F.percentile_approx(col, list(probs), accuracy)
    return df.agg(q.alias("_q")).select(*[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def describe(df: DataFrame, col: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """count, mean, std, min, q25, median, q75, max of one numeric column (exact quartiles).

    The non-null values are numbered once; a single aggregate over the
    numbered values gives the moments, the extremes and the order statistics.
    ``tiebreak`` as in ``exact_quantiles``.
    """
    values, order = _sorted_values(df, col, tiebreak)
    indexed = with_row_index(values, order, name="_i")
    n = indexed.count()
    names = ["q25", "median", "q75"]
    _, qexprs = _quantile_exprs(max(n, 1), [0.25, 0.5, 0.75], names)
    return indexed.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(F.col("_v").cast("double")).alias("mean"),
        F.stddev_samp(F.col("_v").cast("double")).alias("std"),
        F.min("_v").alias("min"),
        *qexprs,
        F.max("_v").alias("max"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Keys occurring on more than one row (GROUP BY ... HAVING count > 1)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) > 1)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """SELECT DISTINCT over ``cols`` (all columns by default); NULLs compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def _moments(centers: list[float]):
    """Per task, sums over the rows where both columns of a pair are known, for all pairs at once."""
    names = ["n", "x", "y", "xx", "yy", "xy", "x_low", "x_high", "y_low", "y_high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for whole in batches:
            for batch in (whole.slice(k, MOMENT_ROWS) for k in range(0, whole.num_rows, MOMENT_ROWS)):
                values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
                known = ~np.isnan(values)
                x, one = np.where(known, values - centers, 0.0), known.astype(float)
                both = known[:, :, None] & known[:, None, :]
                low = np.where(both, values[:, :, None], np.inf).min(axis=0)
                high = np.where(both, values[:, :, None], -np.inf).max(axis=0)
                new = [one.T @ one, x.T @ one, one.T @ x, (x * x).T @ one, one.T @ (x * x), x.T @ x, low, high, low.T, high.T]
                if held is not None:
                    new = [a + b for a, b in zip(held[:6], new[:6])] + [
                        (np.minimum, np.maximum)[k % 2](a, b) for k, (a, b) in enumerate(zip(held[6:], new[6:]))
                    ]
                held = new
        if held is not None:
            yield pa.record_batch([pa.array(range(held[0].size), pa.int32()), *(pa.array(h.ravel()) for h in held)], ["p", *names])

    return run, "p int, " + ", ".join(f"{n} double" for n in names)


def correlation_matrix(df: DataFrame, cols: Sequence[str], against: str | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows; NULL and NaN are missing.

    With ``against``, only the pairs of that column and each of ``cols``.

    NULL when fewer than two complete rows exist or either side is constant on
    them.  Rows: ``col_a, col_b, r``.

    A task adds up the moments of all pairs batch by batch, as products of
    matrices, and sends one row per pair.  Values are taken from their column's
    mean first, so large values with a small spread lose no digits.
    """
    every = list(dict.fromkeys([*cols, *([against] if against else [])]))
    numbers = df.select(*[F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")).alias(f"c{k}") for k, c in enumerate(every)])
    means = numbers.agg(*[F.avg(c) for c in numbers.columns]).first()
    run, schema = _moments([m if m is not None and math.isfinite(m) else 0.0 for m in means])
    lows, highs = ("x_low", "y_low"), ("x_high", "y_high")
    sums = numbers.mapInArrow(run, schema).groupBy("p").agg(
        *[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")], *[F.min(c).alias(c) for c in lows], *[F.max(c).alias(c) for c in highs]
    )
    r = F.when(
        F.expr("n >= 2 and x_low < x_high and y_low < y_high"), F.expr("(xy - x * y / n) / sqrt((xx - x * x / n) * (yy - y * y / n))")
    )
    pairs = [(a, against) for a in cols] if against else [(a, b) for a in cols for b in cols]
    if against:
        pairs += [(b, a) for a, b in pairs if a != b]
    place = {c: k for k, c in enumerate(every)}
    wanted = df.sparkSession.createDataFrame([(a, b, place[a] * len(every) + place[b]) for a, b in pairs], "col_a string, col_b string, p int")
    return wanted.join(sums.select("p", r.alias("r")), "p", "left").select("col_a", "col_b", "r")
