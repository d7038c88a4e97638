"""Uploaded files: validation, a versioned file store, listing and fetching.

The store holds one file per safe name: ``name, upload_id, received_at, size,
content``.  It is kept in two parts under its root folder:

* ``index`` - a versioned table (``quarry.sources.snapshots``) of ``name,
  upload_id, received_at, size``: small rows; every ingestion adds a version
  with the names it changed;
* ``content`` - ``upload_id, content`` of accepted uploads, written once
  per ingestion into ``content/v=<version>`` and never rewritten.

The store is the latest index joined to the content on the (unique) upload
id.  Listing reads only the index; fetching reads content only for the names
it finds.  This replaces a folder of loose files, which does not scale to
millions of names and cannot be written by Spark as a unit.  ``list_files``
lists a real folder of files through a data source of its own, without
reading contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import case_when, file_extension, safe_filename
from quarry.operators.windows import dedup_keep_first
from quarry.sources import folder as file_folder
from quarry.sources import fs, snapshots

# File types accepted for upload (lower-cased extensions).
ALLOWED_EXTENSIONS = ("txt", "json", "png", "jpg", "jpeg", "pdf")
# Largest accepted upload, in bytes.
MAX_UPLOAD_BYTES = 16_000_000

STORE_SCHEMA = "name STRING, upload_id BIGINT, received_at TIMESTAMP_NTZ, size BIGINT, content BINARY"
INDEX_SCHEMA = "name STRING, upload_id BIGINT, received_at TIMESTAMP_NTZ, size BIGINT"
CONTENT_SCHEMA = "upload_id BIGINT, content BINARY, v INT"


def validate_files(
    uploads: DataFrame,
    extensions: Sequence[str] = ALLOWED_EXTENSIONS,
    max_bytes: int = MAX_UPLOAD_BYTES,
    name: str = "file_name",
    content: str = "content",
    length: str = "content_length",
) -> DataFrame:
    """Add ``safe_name``, ``reject_reason`` (first failing rule) and ``accepted``.

    Rules, in order: ``too_large`` (declared length above ``max_bytes``),
    ``no_file`` (no content), ``empty_name`` (no name, empty name, or empty
    safe name), ``bad_extension`` (the extension of the name as sent or of its
    safe form is not allowed; no dot is bad).  Empty content is accepted.
    Stateless, so it also works on a streaming DataFrame.
    """
    allowed = [e.lower() for e in extensions]
    safe = safe_filename(name)
    with_safe = uploads.withColumn("safe_name", safe)
    ext_ok = F.coalesce(file_extension(name).isin(allowed), F.lit(False)) & F.coalesce(
        file_extension("safe_name").isin(allowed), F.lit(False)
    )
    reason = case_when(
        [
            (F.col(length) > F.lit(max_bytes), F.lit("too_large")),
            (F.col(content).isNull(), F.lit("no_file")),
            (F.col(name).isNull() | (F.col(name) == "") | (F.col("safe_name") == ""), F.lit("empty_name")),
            (~ext_ok, F.lit("bad_extension")),
        ],
        F.lit(None).cast("string"),
    )
    return with_safe.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def accepted_files(validated: DataFrame) -> DataFrame:
    """Accepted uploads in store layout."""
    return validated.where(F.col("accepted")).select(
        F.col("safe_name").alias("name"),
        "upload_id",
        "received_at",
        F.length("content").cast("long").alias("size"),
        "content",
    )


def latest_wins() -> list:
    """Winner order in the store: the latest upload of a name, ties to the larger upload id."""
    return [F.col("received_at").desc_nulls_last(), F.col("upload_id").desc_nulls_last()]


def ingest_files(
    spark: SparkSession, validated: DataFrame, store: str, quarantine: str, version: int | None = None
) -> int:
    """Write rejected uploads (with reason) to ``quarantine`` and merge accepted ones into
    the store as a new version: per name, the latest upload wins.  Returns the version.

    Order of writes: quarantine, content, then the index version, so an index
    version only exists once everything it refers to is written; writing the
    same version again replaces exactly what the first attempt wrote.
    """
    rejected = validated.where(~F.col("accepted")).drop("accepted", "safe_name")
    index = f"{store}/index"
    target = version
    if target is None:
        latest = snapshots.latest_version(spark, index)
        target = 0 if latest is None else latest + 1
    rejected.write.mode("overwrite").parquet(snapshots.version_path(quarantine, target))
    accepted = accepted_files(validated)
    # only this batch's winner per name can enter the store; it is chosen without sorting contents
    winners = dedup_keep_first(accepted.drop("content"), ["name"], latest_wins())
    fresh = accepted.join(winners.select("upload_id"), "upload_id", "left_semi")
    if fs.exists(spark, f"{store}/content"):
        # uploads whose content an earlier version already holds (a rerun) are not written twice
        stored = spark.read.schema(CONTENT_SCHEMA).parquet(f"{store}/content").where(F.col("v") < target)
        fresh = fresh.join(stored.select("upload_id"), "upload_id", "left_anti")
    fresh.select("upload_id", "content").write.mode("overwrite").parquet(f"{store}/content/v={target}")
    snapshots.upsert(spark, index, winners, INDEX_SCHEMA, ["name"], latest_wins(), target)
    return target


def read_index(spark: SparkSession, store: str) -> tuple[DataFrame, int | None]:
    """The latest index of the store (empty when nothing is stored) and its version."""
    index = f"{store}/index"
    version = snapshots.latest_version(spark, index)
    if version is None:
        return spark.createDataFrame([], INDEX_SCHEMA), None
    return snapshots.read_merged(spark, index, INDEX_SCHEMA, ["name"], latest_wins(), below=version + 1), version


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored files: ``name, upload_id, received_at, size, content``."""
    current, version = read_index(spark, store)
    if version is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    # content written by versions up to the index's own; later folders belong to unfinished writes
    content = spark.read.schema(CONTENT_SCHEMA).parquet(f"{store}/content").where(F.col("v") <= version)
    return current.join(content.select("upload_id", "content"), "upload_id").select(
        "name", "upload_id", "received_at", "size", "content"
    )


def list_stored(spark: SparkSession, store: str) -> DataFrame:
    """Stored names with their sizes and the number of stored files (on every row); reads no content."""
    current = read_index(spark, store)[0].select("name", "size")
    files = current.count()
    return current.withColumn("files", F.lit(files).cast("long"))


def fetch_files(spark: SparkSession, store: str, requests: DataFrame, requested: str = "requested") -> DataFrame:
    """Answer download requests by safe name: ``requested, name, found, upload_id, size, content``."""
    current = read_store(spark, store).select(F.col("name").alias("_stored"), "upload_id", "size", "content")
    asked = requests.select(requested).withColumn("name", safe_filename(requested))
    joined = asked.join(current, F.col("name") == F.col("_stored"), "left")
    return joined.select(
        requested, "name", F.col("_stored").isNotNull().alias("found"), "upload_id", "size", "content"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Regular files directly in ``folder``: ``path, name, size, modified`` (contents are not read).

    Empty files and names that start with ``_`` or ``.`` are listed as well.
    """
    file_folder.register(spark)
    return spark.read.format("file_folder").load(folder)
