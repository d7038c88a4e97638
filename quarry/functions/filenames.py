"""File names as sent by clients: extensions and path-safe names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_extension(col: Column | str) -> Column:
    """Lower-cased text after the last dot; NULL when there is no dot or no name."""
    c = _col(col)
    return F.when(F.instr(c, ".") > 0, F.lower(F.substring_index(c, ".", -1)))


@F.pandas_udf(StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition, then every non-ASCII character removed.

    Spark has no Unicode normalization function, so this one step runs as an
    Arrow-batched pandas UDF; the rest of the name rules are native.
    """

    def fold(s):
        if s is None:
            return None
        return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")

    return names.map(fold, na_action="ignore")


# Spark copies a deterministic function into every filter and column that uses its
# result, and each copy runs in a Python process of its own.
ascii_fold = ascii_fold.asNondeterministic()


def safe_filename(col: Column | str) -> Column:
    """Reduce a client file name to a path-safe ASCII name.

    Steps: NFKD decomposition and removal of non-ASCII characters; ``/`` and
    ``\\`` become blanks; the text is split at white space and the pieces
    joined with ``_``; characters other than ``A-Z a-z 0-9 _ . -`` are
    removed; finally ``.`` and ``_`` are stripped from both ends.
    ``"../a b.txt"`` gives ``"a_b.txt"``.  NULL stays NULL; the result may be
    the empty string.
    """
    c = ascii_fold(_col(col))
    c = F.regexp_replace(c, r"[/\\]", " ")
    c = F.regexp_replace(c, r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    c = F.regexp_replace(c, r"[\s\x1c-\x1f]+", "_")
    c = F.regexp_replace(c, r"[^A-Za-z0-9_.\-]", "")
    return F.btrim(c, F.lit("._"))
