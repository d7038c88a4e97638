"""Prepare a training corpus: filter, de-duplicate, redact, mix and tokenize documents.

``STAGES`` are applied in order.  Each takes the session, the documents that its
predecessor kept and the folder of tables, and returns a DataFrame, which is
written to shared storage and read again as the next one's documents.

Every stage takes any other columns along, whatever their names, and gives an
empty table for an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm import mixing, near_duplicates, personal_data, pieces, quality
from quarry.llm.shared import staged


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject.

    A null text is judged as an empty one.  Repeated rows share one verdict.
    """
    ranking = quality.learned(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    found = quality.described(docs, keep=True, into="_quality_features")
    return found.where(ranking.score("_quality_features") >= quality.CUT).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; of repeated rows, one.

    Null and empty texts are copies of nothing.  Rows without an id stay.
    """
    return near_duplicates.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with e-mail and IP addresses, card and phone numbers replaced by their kind.

    Null and empty texts stay as they are.  ``n_chars``, if there is one, counts the characters that are left.
    """
    redacted = personal_data.redact_personal_data(docs, personal_data.trained_on(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources wants them.

    Null and empty texts have no words to add and are left out.  A null source is one of its own.
    """
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, their number, and the bytes of the text that each stands for.

    Ids and bytes are little-endian unsigned 32-bit integers.  A null text is an empty one: it has the begin and end ids.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(docs, model)
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
