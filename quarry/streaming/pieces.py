"""Tables kept as pieces: every micro-batch adds what it found, and readers put together what belongs together.

Where input may arrive in any order, a batch can't know what earlier or later ones
add to its spans of rows.  So each batch writes its own pieces as one version
(see ``quarry.sources.snapshots``), and a function of the caller joins them when
they are read.  Every ``FULL_EVERY``-th version holds all pieces before it, joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources import fs, snapshots

Joined = Callable[[DataFrame], DataFrame]

SEEN_SCHEMA = "row_key BINARY, batch INT, day DATE"


def read_pieces(spark: SparkSession, root: str, schema: str, joined: Joined, below: int | None = None) -> DataFrame:
    """All pieces under ``root`` (of versions below ``below``), put together."""
    folders = snapshots.folders_needed(spark, root, below)
    if not folders:
        return spark.createDataFrame([], schema)
    return joined(spark.read.schema(schema).parquet(*folders))


def add_pieces(spark: SparkSession, root: str, pieces: DataFrame, schema: str, joined: Joined, version: int) -> None:
    """Write ``pieces`` as ``version``; writing a version again replaces it."""
    if version and snapshots.holds_all_parts(version):
        pieces = pieces.unionByName(read_pieces(spark, root, schema, joined, below=version))
    pieces.write.mode("overwrite").parquet(snapshots.version_path(root, version))


def unseen_rows(spark: SparkSession, ledger: str, rows: DataFrame, batch: int, day: str) -> DataFrame:
    """The different rows that no other batch has had, recorded in ``ledger`` as those of ``batch``.

    Copies share their ``day``, so a batch is compared only with the days it touches.
    """
    columns = rows.columns
    keyed = rows.distinct().select("*", F.unhex(F.md5(F.to_json(F.struct(*columns)))).alias("row_key"), F.to_date(day).alias("day"))
    days = [r[0] for r in keyed.select("day").distinct().collect()]  # of one batch: few
    if days and fs.exists(spark, ledger):
        seen = spark.read.schema(SEEN_SCHEMA).parquet(ledger).where(F.col("day").isin(days) & (F.col("batch") != batch))
        keyed = keyed.join(seen.select("day", "row_key"), ["day", "row_key"], "left_anti")
    keyed.select("row_key", "day").repartitionByRange("day", "row_key").write.mode("overwrite").partitionBy("day").parquet(
        f"{ledger}/batch={batch}"
    )
    return keyed.select(*columns)
