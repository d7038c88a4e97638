"""Prediction requests as JSON text: validation and feature extraction.

A valid body, after surrounding blanks, is a JSON object whose field ``data``
is an array of exactly N JSON numbers (other fields are ignored).  Otherwise
the first failing reason is reported: ``unparseable`` (NULL, empty or not a
JSON object), ``no_data`` (no ``data`` array), ``wrong_length``,
``not_numeric`` (an element is a string or NULL).  Everything is a native
expression, so this also runs on a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import case_when
from quarry.functions.text import WHITE_SPACE

# One JSON number (as Spark re-serializes array elements).
_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_ALL_NUMBERS = rf"^\[\s*{_NUMBER}(\s*,\s*{_NUMBER})*\s*\]$"


def parse_requests(df: DataFrame, body: str, features: Sequence[str]) -> DataFrame:
    """Add ``valid``, ``reason`` and one DOUBLE column per feature (in ``features`` order)."""
    n = len(features)
    text = F.btrim(F.col(body), F.lit(WHITE_SPACE))
    # parsing ignores what follows a value: inside brackets and inside braces, only a whole value stands
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    whole &= F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit("}"))).isNotNull()
    # each step is a column of its own, so that a body is parsed once and not for every feature
    data = F.try_variant_get(F.col("_object"), "$.data", "variant")
    steps = df.withColumn("_object", F.when(text.startswith("{") & whole, F.try_parse_json(text))).withColumn("_data", data)
    steps = steps.withColumn("_raw", F.when(F.schema_of_variant("_data").startswith("ARRAY"), F.to_json("_data")))
    length = F.json_array_length("_raw")
    reason = case_when(
        [
            (F.col("_object").isNull(), F.lit("unparseable")),
            (length.isNull(), F.lit("no_data")),
            (length != F.lit(n), F.lit("wrong_length")),
            (~F.coalesce(F.col("_raw").rlike(_ALL_NUMBERS), F.lit(False)), F.lit("not_numeric")),
        ],
        F.lit(None).cast("string"),
    )
    parsed = steps.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    parsed = parsed.withColumn("_values", F.when(F.col("valid"), F.from_json("_raw", "array<double>")))
    return parsed.withColumns({name: F.col("_values")[i] for i, name in enumerate(features)}).drop("_object", "_data", "_raw", "_values")
