"""Text and recoding expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of each list element: blanks, single
# quotes and square brackets, which flattens nested list text.
LIST_ELEMENT_STRIP = " '[]"


WHITE_SPACE = " \t\n\r\f\v"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(col: Column | str, case: str = "lower") -> Column:
    """Trim surrounding white space and fold case, so ``" Harvest Bowl"`` equals ``"harvest bowl"``."""
    trimmed = F.btrim(_col(col), F.lit(WHITE_SPACE))
    if case == "lower":
        return F.lower(trimmed)
    if case == "upper":
        return F.upper(trimmed)
    if case == "keep":
        return trimmed
    raise ValueError(f"case must be lower, upper or keep, not {case!r}")


def split_list(col: Column | str) -> Column:
    """Split bracketed list text at every comma into an array of clean tokens.

    Each piece is stripped of blanks, single quotes and square brackets at
    both ends, so ``"[Salsa, [Rice, Beans]], []"`` gives
    ``["Salsa", "Rice", "Beans", ""]``.  Empty tokens are kept; NULL stays NULL.
    """
    pieces = F.split(_col(col), ",")
    return F.transform(pieces, lambda x: F.btrim(x, F.lit(LIST_ELEMENT_STRIP)))


def capitalize_first(col: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest (not per word).

    ``"at_home oFFice"`` gives ``"At_home office"``; NULL stays NULL.
    """
    c = _col(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def map_values(col: Column | str, mapping: Mapping) -> Column:
    """Dictionary recode; values missing from ``mapping`` become NULL."""
    if not mapping:
        return F.lit(None)
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(lookup, _col(col))


def threshold_flag(col: Column | str, limit) -> Column:
    """True when the value is strictly above ``limit``; NULL gives false."""
    return F.coalesce(_col(col) > F.lit(limit), F.lit(False))


def case_when(branches: Sequence[tuple[Column, object]] | Iterable[tuple[Column, object]], default=None) -> Column:
    """Searched CASE: the value of the first true condition, else ``default``."""
    branches = list(branches)
    if not branches:
        return F.lit(default) if not isinstance(default, Column) else default
    cond, value = branches[0]
    expr = F.when(cond, value)
    for cond, value in branches[1:]:
        expr = expr.when(cond, value)
    return expr.otherwise(default)
