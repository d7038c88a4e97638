"""Column expressions.  Every function takes and returns a ``Column``."""

from quarry.functions.filenames import file_extension, safe_filename
from quarry.functions.money import parse_currency, ungroup_thousands
from quarry.functions.time import hour_start
from quarry.functions.text import (
    capitalize_first,
    case_when,
    map_values,
    normalize_label,
    split_list,
    threshold_flag,
)

__all__ = [
    "capitalize_first",
    "case_when",
    "file_extension",
    "hour_start",
    "map_values",
    "normalize_label",
    "parse_currency",
    "safe_filename",
    "split_list",
    "threshold_flag",
    "ungroup_thousands",
]
