"""Small summaries that are made once, stored, and merged later: distinct counts per day, and frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log2 of a distinct-count sketch's cells: 8 KB at most, with a standard error of 0.7 %.
DISTINCT_BITS = 14
#: Values that a sketch of frequent values tracks: counts are too high by 1/4,000 of all rows at most.
TRACKED = 10_000
#: Groups of parts whose sketches are merged before the last merge.
FIRST_MERGES = 64


def distinct_sketches(df: DataFrame, by: str, value: str) -> DataFrame:
    """One sketch of the different non-NULL values for each ``by``: columns ``by`` and ``sketch``."""
    known = df.where(F.col(by).isNotNull() & F.col(value).isNotNull())
    return known.groupBy(by).agg(F.hll_sketch_agg(value, F.lit(DISTINCT_BITS)).alias("sketch"))


def distinct_in_days(sketches: DataFrame, days: DataFrame, lengths: Sequence[int], day: str = "day") -> DataFrame:
    """For each of ``days``, about how many different values its last 1, 7, ... days have (``last_1``, ``last_7``, ...).

    Sketches of the days of a stretch are merged, so that a value seen on several
    of them counts once.  Days without a sketch add nothing.
    """
    longest = max(lengths)
    served = sketches.select(F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("_age"), day, "sketch")
    served = served.withColumn(day, F.date_add(day, F.col("_age")))
    merged = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("_age") < n, F.col("sketch")))).alias(f"last_{n}") for n in lengths
    ]
    counts = served.groupBy(day).agg(*merged)
    return days.join(counts, day, "left").fillna(0, [f"last_{n}" for n in lengths])


def frequent_values(df: DataFrame, value: str, share: float, rows: int) -> DataFrame:
    """The text values that make up at least ``share`` of all ``rows``, with their counts: ``value``, ``approx_rows``.

    Every task counts in a sketch of limited size, however many values there are;
    sketches are merged in two steps.  None with at least ``share`` is missed, and
    counts are never too low and too high by ``rows`` / 4,000 at most.
    """
    if share * TRACKED < 8:
        raise ValueError(f"a share below {8 / TRACKED} needs a larger sketch")
    parts = df.select(value, F.pmod(F.spark_partition_id(), F.lit(FIRST_MERGES)).alias("_part"))
    first = parts.groupBy("_part").agg(F.expr(f"approx_top_k_accumulate({value}, {TRACKED})").alias("_sketch"))
    whole = first.agg(F.expr(f"approx_top_k_combine(_sketch, {TRACKED})").alias("_sketch"))
    found = whole.select(F.expr(f"inline(approx_top_k_estimate(_sketch, {TRACKED}))").alias("value", "approx_rows"))
    return found.where(F.col("approx_rows") >= F.lit(share * rows))
