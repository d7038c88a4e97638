"""Continuous upload ingestion into the versioned file store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import run_dir
from quarry.sources import filestore
from quarry.streaming.sources import ONCE_THROUGH, table_stream

UPLOADS_SCHEMA = (
    "upload_id BIGINT, received_at TIMESTAMP_NTZ, file_name STRING, content_length BIGINT, content BINARY"
)


def ingest_upload_stream(
    uploads: DataFrame, store: str, quarantine: str, checkpoint: str, trigger: dict = ONCE_THROUGH
):
    """Start a query that validates each micro-batch of uploads and merges it into the store.

    Batch ``b`` writes store version ``b + 1`` from the latest complete
    version below it, and its rejects to quarantine version ``b + 1``; a
    replayed batch rewrites the same versions, so restarts neither lose nor
    repeat uploads.  By default, runs until the input available at start is consumed.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        filestore.ingest_files(spark, filestore.validate_files(batch), store, quarantine, version=batch_id + 1)

    return (
        uploads.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def stream_upload_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the uploads table as a stream; return the store once all arrived input is merged."""
    out_dir = out_dir or run_dir(spark, "stream_upload_ingest")
    source = table_stream(spark, data_dir, "uploads", UPLOADS_SCHEMA)
    query = ingest_upload_stream(source, f"{out_dir}/store", f"{out_dir}/quarantine", f"{out_dir}/checkpoint")
    query.awaitTermination()
    return filestore.read_store(spark, f"{out_dir}/store")
