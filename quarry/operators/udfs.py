"""User-defined function surface.

``apply_scalar`` runs a caller's Python function over a column through an
Arrow-batched pandas UDF (never a row-at-a-time UDF).  ``register_nth_highest``
registers a named SQL function whose body is a query.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quarry.operators.ordering import with_row_index


def apply_scalar(df: DataFrame, col: str, fn: Callable, return_type: DataType | str, out: str | None = None) -> DataFrame:
    """Apply ``fn`` to every non-null value of ``col`` (NULL stays NULL) into column ``out``."""

    @F.pandas_udf(return_type)
    def run(values: pd.Series) -> pd.Series:
        return values.map(fn, na_action="ignore")

    return df.withColumn(out or col, run(F.col(col)))


def register_nth_highest(spark: SparkSession, view: str, col: str, name: str = "nth_highest") -> str:
    """Register SQL function ``name(n)``: the n-th highest distinct ``col`` of ``view``, or NULL.

    The distinct values are numbered once, in range buckets, and kept as view
    ``<name>_ranks``, so no task ranks them all; register the function again
    when the data has changed.  Returns the function name.
    """
    values = spark.table(view).select(F.col(col).alias("v")).where(F.col("v").isNotNull()).distinct()
    ranks = with_row_index(values, [F.col("v").desc()], name="r", start=1)
    ranks.createOrReplaceTempView(f"{name}_ranks")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(n INT) RETURNS {values.schema["v"].dataType.simpleString()}
        RETURN (SELECT max(v) FROM {name}_ranks WHERE r = n)
        """
    )
    return name
