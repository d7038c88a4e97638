"""Streaks of equal readings at consecutive ids, kept current while readings arrive in any order.

Each micro-batch writes its long streaks, and the runs that readings of other
batches may continue.  Those are put together when the table is read.  Versions are
numbered by batch, so a replayed batch replaces what it wrote, and a restart
neither loses nor repeats readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.sequences import merge_intervals
from quarry.session import run_dir
from quarry.streaming.pieces import add_pieces, read_pieces
from quarry.streaming.sources import ONCE_THROUGH, table_stream

READINGS_SCHEMA = "id BIGINT, num BIGINT"
RUN_SCHEMA = "first_id BIGINT, last_id BIGINT, num BIGINT"
LEAST = 3
# Consecutive ids that one task looks at together.
BLOCK_IDS = 100_000

STREAM_READING_STREAKS_SQL = f"""
WITH r AS (SELECT DISTINCT id, num FROM readings WHERE num IS NOT NULL),
g AS (SELECT id, num, id - row_number() OVER (PARTITION BY num ORDER BY id) AS run FROM r)
SELECT min(id) AS first_id, max(id) AS last_id, num, count(*)::BIGINT AS length
FROM g GROUP BY num, run HAVING count(*) >= {LEAST}
"""


def runs(readings: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Runs of one number at consecutive ids that are streaks already or may still grow.

    Runs are found within blocks of ids, so one number may fill the whole input.
    A run may grow where the next id wasn't among ``readings`` or lies in another
    block.  A null number belongs to no run but ends one.
    """
    rows = readings.where("id IS NOT NULL").select("id", "num").distinct().withColumn("block", F.floor(F.col("id") / block_ids))
    in_block = Window.partitionBy("block").orderBy("id")
    before, after = F.lag("id").over(in_block), F.lead("id").over(in_block)
    rows = rows.select(
        "*",
        F.coalesce(before != F.col("id") - 1, F.lit(True)).alias("open_before"),
        F.coalesce(after != F.col("id") + 1, F.lit(True)).alias("open_after"),
        F.lag("num").over(in_block).eqNullSafe(F.col("num")).alias("same"),
    )
    starts = (F.col("open_before") | ~F.col("same")).cast("int")
    found = rows.withColumn("run", F.sum(starts).over(in_block)).where("num IS NOT NULL").groupBy("block", "run").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.first("num").alias("num"),
        F.bool_or(F.col("open_before") | F.col("open_after")).alias("grows"),
    )
    return found.where(F.col("grows") | (F.col("last_id") - F.col("first_id") + 1 >= LEAST)).select("first_id", "last_id", "num")


def joined_runs(pieces: DataFrame) -> DataFrame:
    """Runs of the same number that touch or overlap become one."""
    until = pieces.withColumn("until", F.col("last_id") + 1)
    whole = merge_intervals(until, "num", "first_id", "until", "first_id", "until", count="pieces")
    return whole.select("first_id", (F.col("until") - 1).alias("last_id"), "num")


def extend_streaks(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Add the runs of ``batch`` to the table under ``root`` as version ``batch_id``."""
    add_pieces(spark, root, runs(batch), RUN_SCHEMA, joined_runs, batch_id)


def watch_streaks(readings: DataFrame, root: str, checkpoint: str, trigger: dict = ONCE_THROUGH):
    """Start a query that keeps the streaks under ``root`` current.

    ``trigger={"processingTime": "1 minute"}`` keeps it running until stopped.
    """

    def extend(batch: DataFrame, batch_id: int) -> None:
        extend_streaks(batch.sparkSession, root, batch, batch_id)

    return readings.writeStream.foreachBatch(extend).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_streaks(spark: SparkSession, root: str) -> DataFrame:
    """All streaks so far; one that may still grow counts with its present length."""
    length = F.col("last_id") - F.col("first_id") + 1
    return read_pieces(spark, root, RUN_SCHEMA, joined_runs).withColumn("length", length).where(F.col("length") >= LEAST)


def stream_reading_streaks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the readings table; return every streak of three or more equal readings at consecutive ids."""
    out_dir = out_dir or run_dir(spark, "stream_reading_streaks")
    source = table_stream(spark, data_dir, "readings", READINGS_SCHEMA)
    watch_streaks(source, f"{out_dir}/streaks", f"{out_dir}/checkpoint").awaitTermination()
    return read_streaks(spark, f"{out_dir}/streaks")
