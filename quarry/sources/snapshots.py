"""Versioned Parquet tables: every change writes a new version.

A table lives under ``<root>/v=<n>`` folders.  A version counts once its
``_SUCCESS`` marker exists, so a crashed write is simply ignored.  Writers
read complete versions below the one they write and never overwrite a version
they read; writing version ``n`` again from the same inputs gives the same
table, which makes replays after a failure safe.

A version holds only what changed: rows by key (``upsert``, ``read_merged``),
or whole parts of a table partitioned by a ``part`` column (``read_parts``).
Every ``FULL_EVERY``-th version holds all of the table, so that a reader never
looks at more versions than that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keyjoin import join_on_keys
from quarry.operators.windows import dedup_keep_first
from quarry.sources import fs


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of the table at ``root``, ascending."""
    out = []
    for name in fs.list_subfolders(spark, root):
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    found = [v for v in versions(spark, root) if below is None or v < below]
    return found[-1] if found else None


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


FULL_EVERY = 100


def holds_all_parts(version: int) -> bool:
    return version % FULL_EVERY == 0


def folders_needed(spark: SparkSession, root: str, below: int | None = None) -> list[str]:
    """Folders of the complete versions (below ``below``) that together hold the table."""
    complete = [v for v in versions(spark, root) if below is None or v < below]
    full = max(filter(holds_all_parts, complete), default=0)
    return [version_path(root, v) for v in complete if v >= full]


def read_parts(spark: SparkSession, root: str, schema: str, part: str, below: int | None = None) -> DataFrame:
    """Each part as the newest complete version (below ``below``) that holds it has it.

    ``schema`` includes the partition column ``part``.
    """
    folders = folders_needed(spark, root, below)
    if not folders:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, v INT").option("basePath", root).parquet(*folders)
    newest = stored.groupBy(part).agg(F.max("v").alias("v"))
    return join_on_keys(stored, newest, [part, "v"]).drop("v")


def read_merged(
    spark: SparkSession, root: str, schema: str, keys: Sequence[str], winner_order: Sequence[Column], below: int | None = None
) -> DataFrame:
    """Per key, the row first in ``winner_order`` among all versions (below ``below``)."""
    folders = folders_needed(spark, root, below)
    if not folders:
        return spark.createDataFrame([], schema)
    return dedup_keep_first(spark.read.schema(schema).parquet(*folders), keys, winner_order)


def upsert(
    spark: SparkSession,
    root: str,
    changes: DataFrame,
    schema: str,
    keys: Sequence[str],
    winner_order: Sequence[Column],
    version: int,
) -> None:
    """Add ``changes`` to the table at ``root`` as ``version``; read it with ``read_merged``.

    Only the changes are written, so the cost of a version follows them and not
    the table; every ``FULL_EVERY``-th version merges all earlier ones.
    """
    if holds_all_parts(version) and folders_needed(spark, root, below=version):
        changes = read_merged(spark, root, schema, keys, winner_order, below=version).unionByName(changes)
    dedup_keep_first(changes, keys, winner_order).write.mode("overwrite").parquet(version_path(root, version))
