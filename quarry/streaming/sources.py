"""Streaming reads of named Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import fs

#: Trigger that consumes what has arrived and then stops; ``{"processingTime": "1 minute"}`` keeps a stream running.
ONCE_THROUGH = {"availableNow": True}


def table_stream(spark: SparkSession, folder: str, name: str, schema: str, files_per_batch: int = 1_000) -> DataFrame:
    """A stream of the files of table ``name`` in ``folder``.

    The table is either a folder ``<name>.parquet/`` of part files (the usual
    layout of a written table) or files ``<name>*.parquet`` directly in
    ``folder``.  New files that arrive later are picked up by the next
    micro-batch; ``files_per_batch`` bounds each batch, so that a large backlog
    is worked off in steps and a failure repeats one step only.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    table_dir = f"{folder.rstrip('/')}/{name}.parquet"
    if fs.is_dir(spark, table_dir):
        return reader.parquet(table_dir)
    return reader.option("pathGlobFilter", f"{name}*.parquet").option("recursiveFileLookup", "false").parquet(folder)
