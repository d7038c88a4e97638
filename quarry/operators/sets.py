"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def concat_rows(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates; missing columns become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
