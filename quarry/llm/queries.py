"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm import forest, mixing, near_duplicates, neighbour_graph, personal_data, pieces, quality, secrets, sharding, text_rules, warc
from quarry.session import run_dir


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and return what reading them back gives, a row for each page."""
    folder = run_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, of 64 MiB of text at most."""
    return sharding.hash_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix with source weights 5, 2 and 1 takes of every document."""
    mix = mixing.mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, at a similarity of 0.75."""
    return near_duplicates.near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids, of the text they decode to and of the bytes where pieces start and end."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode(spark.read.parquet(f"{data_dir}/documents.parquet"), model, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2("starts", 256).alias("starts_sha256"),
        F.sha2("ends", 256).alias("ends_sha256"),
    )


def _span_report(found: DataFrame, kinds: tuple[str, ...], base: str) -> DataFrame:
    """Counts of the base spans by kind, a digest of them, and all spans as text; ``base`` tells which are base spans."""
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}' and {base})) as long)").alias(f"n_{k}") for k in kinds),
        F.sha2(F.expr(joined.format(f"filter(spans, s -> {base})")), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document; those that only entropy shows aren't base spans."""
    found = secrets.find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return _span_report(found, ("assign", "access", "hex"), "s.kind != 'entropy'")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document; those that only the random field finds aren't base spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = personal_data.find_personal_data(documents, personal_data.trained_on(documents))
    return _span_report(found, personal_data.KINDS, "s.strict")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned without the labels of a fifth of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    ranking = quality.learned(documents, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return (
        quality.described(documents)
        .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), ranking.score().alias("score"))
        .withColumn("predicted", (F.col("score") >= quality.CUT).cast("int"))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return forest.nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal vectors of every vector, at a cosine of 0.98 within its label."""
    return neighbour_graph.vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repeats in every document, and whether it passes the rules and compression bands."""
    found = text_rules.measured(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("base_failed", text_rules.too_poor())
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.expr("not base_failed and in_bands").alias("kept"), "ratio", "odd_chunks",
    )
