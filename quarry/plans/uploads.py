"""File uploads as received: validation, safe names, the file store, listing
and download requests.

Names are reduced to path-safe ASCII (``safe_filename``); an upload needs a
file, a usable name and an allowed extension and may not exceed 16,000,000
bytes.  Accepted uploads go into a versioned store where the latest upload of
a name wins; rejected ones go to a quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import file_extension, safe_filename
from quarry.operators.keyjoin import join_on_keys
from quarry.operators.ordering import with_row_index
from quarry.session import run_dir
from quarry.sources import filestore
from quarry.sources import folder as file_folder
from quarry.sources.tables import read_table

UPLOADS_SCHEMA = (
    "upload_id BIGINT, received_at TIMESTAMP_NTZ, file_name STRING, content_length BIGINT, content BINARY"
)


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads", schema=UPLOADS_SCHEMA)


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every upload, with the first failing reason and the safe name."""
    checked = filestore.validate_files(uploads(spark, data_dir))
    return checked.select("upload_id", "accepted", "reject_reason", "safe_name")


def sanitize_upload_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload's name as sent, its safe form and its lower-cased extension."""
    return uploads(spark, data_dir).select(
        "upload_id", "file_name", safe_filename("file_name").alias("safe_name"), file_extension("file_name").alias("extension")
    )


def ingest_all_uploads(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Ingest every upload into ``<out_dir>/store`` (quarantine beside it); return the store root."""
    store, quarantine = f"{out_dir}/store", f"{out_dir}/quarantine"
    filestore.ingest_files(spark, filestore.validate_files(uploads(spark, data_dir)), store, quarantine)
    return store


def ingest_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate uploads, quarantine rejects and merge accepted ones into the store (latest wins).

    Each run writes a new store version and never overwrites the one it
    reads; rerunning with the same uploads yields the same store.  Returns
    the latest store.
    """
    out_dir = out_dir or run_dir(spark, "ingest_uploads")
    store = ingest_all_uploads(spark, data_dir, out_dir)
    return filestore.read_store(spark, store)


def list_stored_files(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The files of ``store``: name, size and the file count.

    Writes nothing.  Without a ``store``, all uploads are first ingested into a new one.
    """
    store = store or ingest_all_uploads(spark, data_dir, run_dir(spark, "list_stored_files"))
    return filestore.list_stored(spark, store).select("name", "size", "files")


def sent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct file name ever sent, as a download request."""
    names = uploads(spark, data_dir).select(F.col("file_name").alias("requested"))
    return names.where(F.col("requested").isNotNull()).distinct()


def fetch_stored_files(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Serve each distinct file name ever sent as a download request against ``store``.

    Writes nothing.  Without a ``store``, all uploads are first ingested into a new one.
    """
    store = store or ingest_all_uploads(spark, data_dir, run_dir(spark, "fetch_stored_files"))
    return filestore.fetch_files(spark, store, sent_names(spark, data_dir)).drop("upload_id")


def serve_existing_store(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Serve each distinct file name ever sent from the ``store`` that an earlier run left.

    Nothing is ingested or written.  Every row also tells how many files are stored.
    """
    files = filestore.read_index(spark, store)[0].count()
    served = filestore.fetch_files(spark, store, sent_names(spark, data_dir))
    return served.withColumn("files", F.lit(files).cast("long"))


def stored_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted upload as a version of its safe name: when it was replaced, and whether it changed the content.

    Contents are compared by SHA-256 and never shuffled.
    """
    accepted = filestore.accepted_files(filestore.validate_files(uploads(spark, data_dir)))
    files = accepted.withColumn("digest", F.sha2("content", 256)).drop("content")
    placed = with_row_index(files, ["received_at", "upload_id"], name="version", partition_by=["name"], start=1)
    before = placed.select("name", (F.col("version") + 1).alias("version"), F.col("digest").alias("_before"))
    after = placed.select("name", (F.col("version") - 1).alias("version"), F.col("received_at").alias("replaced_at"))
    linked = join_on_keys(join_on_keys(placed, before, ["name", "version"], "left"), after, ["name", "version"], "left")
    return linked.select(
        "upload_id", "name", "version", F.col("received_at").alias("stored_at"), "replaced_at", "size",
        F.coalesce(F.col("digest") != F.col("_before"), F.lit(True)).alias("changed"),
    )


def file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every regular file directly in ``folder`` with its size and the SHA-256 of its content."""
    file_folder.register(spark)
    files = spark.read.format("file_folder").option("contents", "true").load(folder)
    return files.select("name", "size", F.sha2("content", 256).alias("sha256"))
