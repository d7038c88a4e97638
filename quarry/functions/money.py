"""Money held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a price before it is read.
CURRENCY_STRIP = "$ "
PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Commas between all thousands of the whole part.
GROUPED_DECIMAL = r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\z"


def parse_currency(col: Column | str, precision: int = 18, scale: int = 2, lenient: bool = True) -> Column:
    """Strip ``$`` and blanks from both ends of a price and read it as a decimal.

    ``"$12.40 "`` and ``"$ 12.40"`` give 12.40.  Text that is then not a plain
    number (``"$1,204.50"``, ``"$1e3"``, ``"n/a"``, ``""``) gives NULL when ``lenient``;
    otherwise it raises under ANSI mode, like a strict cast.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.btrim(c, F.lit(CURRENCY_STRIP))
    target = f"decimal({precision},{scale})"
    plain = F.when(stripped.rlike(PLAIN_DECIMAL), stripped)
    return plain.try_cast(target) if lenient else F.when(stripped.isNull(), None).otherwise(
        F.coalesce(plain, F.lit("not a plain number"))
    ).cast(target)


def ungroup_thousands(col: Column | str) -> Column:
    """A price without the commas between its thousands; NULL unless they group the whole part correctly.

    ``"$1,204.50"`` gives ``"1204.50"``; ``"12,04"``, ``"1204,50"`` and ``"12.40"`` give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.btrim(c, F.lit(CURRENCY_STRIP))
    return F.when(stripped.rlike(GROUPED_DECIMAL), F.replace(stripped, F.lit(","), F.lit("")))
