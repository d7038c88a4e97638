"""Delimited text with a header: tab-, pipe- or comma-separated.

Spark's CSV source keeps ``NULL`` and ``NA`` as text and trims nothing on
read, but trims blanks on write by default.  These helpers set the options so
that a write followed by a read returns exactly the same rows: NULL stays NULL,
the empty string stays empty, blanks and tokens such as ``N/A`` stay as they
were.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
# NULL is written as an empty field and the empty string as a quoted empty field.
_WRITE = {**_COMMON, "emptyValue": '""'}
# Spark maps both an unquoted empty field and a quoted "" to its NULL token on
# read; the parser tells them apart, so a quoted empty field is read as this
# marker first and turned back into the empty string afterwards.
_EMPTY_MARK = "\u0000quarry-empty\u0000"
_READ = {**_COMMON, "emptyValue": _EMPTY_MARK}


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text with a header, losslessly readable by ``read_delimited``.

    NULL is written as an empty field and the empty string as ``""``; fields
    holding the separator, quotes or line breaks are quoted.
    """
    (
        df.write.mode(mode)
        .options(**_WRITE)
        .option("sep", sep)
        .option("quoteAll", "false")
        .csv(path)
    )


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text column of ``df`` holds a line break."""
    texts = [F.col(f"`{name}`") for name, kind in df.dtypes if kind == "string"]
    found = F.exists(F.array(*texts), lambda text: text.rlike(r"[\r\n]"))
    return bool(texts) and not df.where(found).isEmpty()


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | str | None = None,
    na_values: Iterable[str] = (),
    line_breaks: bool = False,
) -> DataFrame:
    """Read delimited text with a header.

    Set ``line_breaks`` only for fields that hold line breaks (see
    ``has_line_breaks``): such a file can't be split, so one task reads it whole.

    With a ``schema`` nothing is inferred (the production setting); without
    one, types are inferred in an extra pass.  Each token in ``na_values``
    (for example ``"NA"`` or ``"NULL"``) is turned into NULL in string
    columns; an unquoted empty field is NULL and ``""`` is the empty string.
    """
    reader = spark.read.options(**_READ).option("sep", sep).option("multiLine", line_breaks)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    df = df.select(
        *[
            F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )
    tokens = list(na_values)
    if tokens:
        df = df.select(
            *[
                F.when(F.col(f.name).isin(tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
                if f.dataType.simpleString() == "string"
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    return df
