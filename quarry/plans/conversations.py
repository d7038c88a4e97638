"""Conversation logs: removing a turn counted from the end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.sequences import drop_nth_from_end
from quarry.sources.tables import read_table

DROP_NTH_LATEST_TURN_SQL = """
WITH d AS (SELECT DISTINCT * FROM conversations),
r AS (SELECT *, row_number() OVER (PARTITION BY conv_id
                                   ORDER BY turn DESC NULLS LAST, role DESC NULLS LAST, text DESC NULLS LAST) AS rn
      FROM d)
SELECT conv_id, turn, role, text FROM r WHERE rn <> 2
"""


def drop_nth_latest_turn(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Remove the ``n``-th turn from the end of every conversation (by turn, role, text)."""
    turns = read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text").distinct()
    return drop_nth_from_end(turns, "conv_id", ["turn", "role", "text"], n)
