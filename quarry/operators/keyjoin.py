"""Joining a table back to a result derived from it, on keys that may be NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join where every key is equal or both NULL; the right side's key columns are dropped.

    The right keys are renamed first, so the join also works when ``right``
    was computed from ``left`` (a self join in disguise).
    """
    keys = list(keys)
    renamed = {k: f"_qj{i}" for i, k in enumerate(keys)}
    r = right.select(*[F.col(f"`{c}`").alias(renamed.get(c, c)) for c in right.columns])
    cond = [F.col(f"`{k}`").eqNullSafe(F.col(renamed[k])) for k in keys]
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*renamed.values())
