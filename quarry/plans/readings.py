"""Logged numbers: values repeated at consecutive ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.windows import consecutive_values
from quarry.sources.tables import read_table

CONSECUTIVE_READINGS_SQL = """
SELECT DISTINCT a.num FROM readings a
JOIN readings b ON b.id = a.id + 1 AND b.num = a.num
JOIN readings c ON c.id = a.id + 2 AND c.num = a.num
"""


def consecutive_readings(spark: SparkSession, data_dir: str, times: int = 3) -> DataFrame:
    """Numbers logged at least ``times`` times in a row at consecutive ids."""
    return consecutive_values(read_table(spark, data_dir, "readings"), "id", "num", times)
