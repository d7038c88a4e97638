"""Hourly revenue and quantity per item, maintained while order lines stream in.

Each micro-batch is merged into a versioned table of totals per (hour of
order time, item); late lines count however late they are, since every batch
adds to whatever hour its lines belong to.  The table holds one row per
(hour, item) and is partitioned by order day; a batch rewrites only the days
that its lines belong to, so its cost follows the batch and not the history.

Repeated lines (same ``line_no``) count once.  Within a batch, ``distinct()``
collapses copies inside each task before any shuffle, so even one line copied
a huge number of times never gathers in one task.  Across batches, copies
share their order time, so each batch records the line numbers it counted in
a ledger partitioned by order day, and a new batch anti-joins its lines with
just the ledger days it touches, whatever order the input files are picked
up in.  Batch ``b`` writes its ledger folder and then version ``b`` of the
table; a replay replaces both.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import normalize_label, parse_currency
from quarry.functions.time import hour_start
from quarry.session import run_dir
from quarry.sources import fs, snapshots
from quarry.streaming.sources import ONCE_THROUGH, table_stream

ORDER_LINES_SCHEMA = (
    "order_id BIGINT, quantity BIGINT, item_name STRING, choice_description STRING, "
    "item_price STRING, ordered_at TIMESTAMP_NTZ, line_no BIGINT"
)
HOURLY_SCHEMA = "hour TIMESTAMP_NTZ, item_name STRING, revenue DECIMAL(38,2), quantity BIGINT, lines BIGINT, order_date DATE"
LEDGER_SCHEMA = "line_no BIGINT, batch INT, order_date DATE"
KEYS = ["hour", "item_name"]


def hourly_totals(lines: DataFrame) -> DataFrame:
    """Totals per (hour of order time, normalized item) of distinct lines."""
    return lines.groupBy(
        hour_start("ordered_at").alias("hour"), normalize_label("item_name").alias("item_name")
    ).agg(
        F.coalesce(F.sum(parse_currency("item_price")), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def merge_lines(spark: SparkSession, root: str, batch: DataFrame, version: int) -> None:
    """Add the lines of ``batch`` not counted before to the table under ``root`` as ``version``."""
    table, ledger = f"{root}/hourly", f"{root}/counted"
    # read three times below; recomputed from the batch's own input if a block is lost
    lines = (
        batch.select("line_no", "ordered_at", "item_name", "quantity", "item_price")
        .distinct()
        .withColumn("order_date", F.to_date("ordered_at"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        # the order days of one micro-batch: a bounded list of dates
        days = [r[0] for r in lines.select("order_date").distinct().collect() if r[0] is not None]
        new = lines
        if days and fs.exists(spark, ledger):
            counted = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(
                F.col("order_date").isin(days) & (F.col("batch") != F.lit(version))
            )
            new = lines.join(counted.select("order_date", "line_no"), ["order_date", "line_no"], "left_anti")
        # ranges of (day, line) keep each day in few files and still split a very busy day
        new.select("line_no", "order_date").repartitionByRange("order_date", "line_no").write.mode(
            "overwrite"
        ).partitionBy("order_date").parquet(f"{ledger}/batch={version}")
        previous = snapshots.read_parts(spark, table, HOURLY_SCHEMA, "order_date", below=version)
        if not snapshots.holds_all_parts(version):
            previous = previous.where(F.col("order_date").isin(days) | F.col("order_date").isNull())
        added = hourly_totals(new).withColumn("order_date", F.to_date("hour"))
        merged = previous.unionByName(added).groupBy("order_date", *KEYS).agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.sum("quantity").alias("quantity"),
            F.sum("lines").alias("lines"),
        )
        merged.repartitionByRange("order_date", *KEYS).write.mode("overwrite").partitionBy("order_date").parquet(
            snapshots.version_path(table, version)
        )
    finally:
        lines.unpersist()


def maintain_hourly_revenue(lines: DataFrame, root: str, checkpoint: str, trigger: dict = ONCE_THROUGH):
    """Start a query that merges each micro-batch of order lines into the table under ``root``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_lines(batch.sparkSession, root, batch, batch_id)

    return (
        lines.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The hourly table as the latest complete batch left it."""
    return snapshots.read_parts(spark, f"{root}/hourly", HOURLY_SCHEMA, "order_date").select(
        "hour", "item_name", "revenue", "quantity", "lines"
    )


def stream_item_revenue_hourly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the order lines into the hourly table; return it once all arrived lines are counted."""
    out_dir = out_dir or run_dir(spark, "stream_item_revenue_hourly")
    source = table_stream(spark, data_dir, "order_lines", ORDER_LINES_SCHEMA)
    query = maintain_hourly_revenue(source, out_dir, f"{out_dir}/checkpoint")
    query.awaitTermination()
    return read_hourly_revenue(spark, out_dir)


STREAM_ITEM_REVENUE_HOURLY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT date_trunc('hour', ordered_at) AS hour, lower(trim(item_name, ' ')) AS item_name,
       CAST(coalesce(sum(TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS revenue,
       sum(quantity)::BIGINT AS quantity, count(*)::BIGINT AS lines
FROM l GROUP BY 1, 2
"""
