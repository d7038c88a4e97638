"""Readers and writers: Parquet tables by name, delimited text, the file store."""

from quarry.sources.delimited import read_delimited, write_delimited
from quarry.sources.tables import read_table

__all__ = ["read_delimited", "read_table", "write_delimited"]
