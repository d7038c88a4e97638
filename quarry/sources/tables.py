"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Sequence[str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read table ``name`` from ``folder``.

    ``schema`` declares the expected columns and types instead of taking them
    from the file footer; ``columns`` projects early (Catalyst would prune
    anyway, this just states intent).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def with_file_position(df: DataFrame, file_col: str = "file_path", row_col: str = "file_row") -> DataFrame:
    """Add each row's source file and its 0-based row number within that file.

    Stored order as a sort key, for tables without an order column: ``(file,
    row)`` ordered by ``with_row_index`` numbers rows the way they were
    written.  Works on Parquet scans (``_metadata.row_index``), before any
    other transformation.
    """
    return df.withColumn(file_col, F.col("_metadata.file_path")).withColumn(row_col, F.col("_metadata.row_index"))


def replace_parts(df: DataFrame, path: str, part: str) -> None:
    """Write ``df`` to the table at ``path``, kept in a folder for each value of ``part``.

    Parts that ``df`` has rows of are replaced as a whole; all others stay as they
    are, untouched.  Rows of a large part are spread over several files.
    """
    others = [c for c in df.columns if c != part]
    df.repartitionByRange(part, *others).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path)
