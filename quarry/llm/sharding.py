"""Shards of bounded size by extendible hashing, in DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from quarry.llm.shared import staged

#: Hash bits looked at in one pass; a directory has at most two to this power entries per bucket that needs it.
STEP = 12


def hash_shards(df: DataFrame, id: str = "doc_id", text: str = "text", most_bytes: int = 64 << 20) -> DataFrame:
    """Assign every row to a shard whose texts take ``most_bytes`` (UTF-8) at most.

    Rows hash to 64 bits.  A shard is a prefix of those bits, the shortest that
    fits: a bucket splits on its next bit only while it is too large, and its
    neighbours stay as they are.  The directory comes from the sizes of hash
    prefixes, 12 bits at a time, of which later passes read only buckets that
    are still too large.

    Returns ``id``, ``bytes``, ``shard`` (its prefix as binary digits),
    ``depth`` (their number) and ``shard_bytes``.  A null text has 0 bytes.
    Equal rows share all bits; where they alone exceed the limit, they are dealt
    to numbered pages (``prefix.salt.page``).  A single longer text gets a shard
    of its own, the only kind above the limit.  An empty table gives no rows.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    left = staged(df.select(F.col(id).alias("_id"), size.alias("bytes"), F.xxhash64(id, text).alias("_hash")), "shard-sizes")
    done = []
    for base in range(0, 64, STEP):
        top = min(64, base + STEP)
        left = left.withColumn("_cell", F.shiftrightunsigned("_hash", 64 - top))
        depths = F.sequence(F.lit(base + 1 if base else 0), F.lit(top))
        cells = left.groupBy("_cell").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        cells = cells.withColumn("depth", F.explode(depths))
        cells = cells.withColumn("_prefix", F.expr(f"shiftrightunsigned(_cell, {top} - depth)"))
        bucket = Window.partitionBy("depth", "_prefix")
        fits = (F.col("shard_bytes") <= most_bytes) | (F.col("rows") == 1)
        directory = staged(
            cells.withColumns({"shard_bytes": F.sum("bytes").over(bucket), "rows": F.sum("rows").over(bucket)})
            .groupBy("_cell")
            .agg(F.min(F.when(fits, F.struct("depth", "_prefix", "shard_bytes"))).alias("_at")),
            "shard-directory",
        )
        found = left.join(directory, "_cell")
        digits = F.expr("if(_at.depth = 0, '', lpad(bin(_at._prefix), _at.depth, '0'))")
        done.append(
            found.where("_at is not null").select(
                F.col("_id").alias(id), "bytes", digits.alias("shard"), F.col("_at.depth").alias("depth"), "_at.shard_bytes"
            )
        )
        large = directory.where("_at is null")
        if large.isEmpty():
            break
        left = found.where("_at is null").select("_id", "bytes", "_hash")
    else:
        done.append(_pages(left, id, most_bytes))
    return reduce(DataFrame.unionByName, done)


def _pages(left: DataFrame, id: str, most_bytes: int) -> DataFrame:
    """Deal rows with one hash to pages; their first reader splits them, so that no task gets all."""
    # read from files, so that a task that runs again deals its rows as before
    salted = staged(left, "equal-rows").withColumn("_salt", F.spark_partition_id())
    key = ["_hash", "_salt"]
    each = F.greatest(F.lit(1), F.floor(F.lit(most_bytes) / F.greatest(F.lit(1), F.max("bytes").over(Window.partitionBy(*key)))))
    row = F.row_number().over(Window.partitionBy(*key).orderBy("bytes"))
    paged = salted.withColumn("_page", F.floor((row - 1) / each))
    shard = F.concat_ws(".", F.lpad(F.bin("_hash"), 64, "0"), "_salt", "_page")
    total = F.sum("bytes").over(Window.partitionBy(*key, "_page"))
    return paged.select(
        F.col("_id").alias(id), "bytes", shard.alias("shard"), F.lit(64).alias("depth"), total.alias("shard_bytes")
    )
