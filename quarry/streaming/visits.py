"""Visits of each user, and signups without a purchase, kept current while events arrive in any order.

An event counts however late it arrives, so neither job may forget old state at a
watermark.  Both keep what they know in tables on shared storage, and a batch reads
and writes only what its own days touch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keyjoin import join_on_keys
from quarry.operators.sequences import merge_intervals
from quarry.session import run_dir
from quarry.sources import snapshots
from quarry.streaming.pieces import add_pieces, read_pieces, unseen_rows
from quarry.streaming.sources import ONCE_THROUGH, table_stream

EVENTS_SCHEMA = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
VISIT_SCHEMA = "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, events BIGINT, purchases BIGINT"
#: Longest pause within a visit.
PAUSE_HOURS = 3

STREAM_USER_SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL {PAUSE_HOURS} HOURS THEN 0 ELSE 1 END AS opens FROM e),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS events,
       (count(*) FILTER (event_type = 'purchase'))::BIGINT AS purchases
FROM s GROUP BY user_id, visit
"""


def joined_visits(visits: DataFrame) -> DataFrame:
    """Visits of a user that begin at most ``PAUSE_HOURS`` after another's end become one."""
    pause = F.make_dt_interval(hours=F.lit(PAUSE_HOURS))
    reach = visits.withColumn("_until", F.col("session_end") + pause)
    spans = merge_intervals(reach, "user_id", "session_start", "_until", "session_start", "_until", count="_n", sums=["events", "purchases"])
    return spans.select("user_id", "session_start", (F.col("_until") - pause).alias("session_end"), "events", "purchases")


def add_events(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Add the visits among the events of ``batch`` that no other batch has had."""
    known = batch.where("user_id is not null and ts is not null")
    new = unseen_rows(spark, f"{root}/seen", known, batch_id, "ts")
    single = new.select(
        "user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(1).cast("long").alias("events"),
        F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("long").alias("purchases"),
    )
    add_pieces(spark, f"{root}/visits", joined_visits(single), VISIT_SCHEMA, joined_visits, batch_id)


def read_visits(spark: SparkSession, root: str) -> DataFrame:
    """All visits so far; one that is still open counts with its present length."""
    return read_pieces(spark, f"{root}/visits", VISIT_SCHEMA, joined_visits)


def follow(
    events: DataFrame, add: Callable[[SparkSession, str, DataFrame, int], None], root: str, checkpoint: str, trigger: dict = ONCE_THROUGH
):
    """Start a query that hands each micro-batch to ``add``.

    ``trigger={"processingTime": "1 minute"}`` keeps it running until stopped.
    """

    def one(batch: DataFrame, batch_id: int) -> None:
        add(batch.sparkSession, root, batch, batch_id)

    return events.writeStream.foreachBatch(one).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def stream_user_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the events; return every visit: a user's events with pauses of three hours at most."""
    out_dir = out_dir or run_dir(spark, "stream_user_sessions")
    source = table_stream(spark, data_dir, "events", EVENTS_SCHEMA)
    follow(source, add_events, out_dir, f"{out_dir}/checkpoint").awaitTermination()
    return read_visits(spark, out_dir)


MOMENT_SCHEMA = "user_id BIGINT, signup BOOLEAN, first TIMESTAMP_NTZ, last TIMESTAMP_NTZ, batch INT, day DATE"
SIGNUP_SCHEMA = "user_id BIGINT, signed_up_at TIMESTAMP_NTZ, answered BOOLEAN, day DATE"
ANSWER_HOURS = 24

STREAM_SIGNUPS_WITHOUT_PURCHASE_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL)
SELECT DISTINCT s.user_id, s.ts AS signed_up_at FROM e s
WHERE s.event_type = 'signup' AND s.ts + INTERVAL {ANSWER_HOURS} HOURS < (SELECT max(ts) FROM e)
  AND NOT EXISTS (SELECT 1 FROM e p WHERE p.event_type = 'purchase' AND p.user_id = s.user_id
                  AND p.ts >= s.ts AND p.ts <= s.ts + INTERVAL {ANSWER_HOURS} HOURS)
"""


def judged_signups(moments: DataFrame) -> DataFrame:
    """Each signup with whether its user purchased within ``ANSWER_HOURS``, at the same moment included.

    A day after a signup ends on the next calendar day, so the last purchase of
    its own day and the first one of the next decide; a user's purchases are one row a day.
    """
    signups = moments.where("signup").select("user_id", F.col("first").alias("signed_up_at"), "day").distinct()
    bought = moments.where("not signup").groupBy("user_id", "day").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    same = join_on_keys(signups, bought.select("user_id", "day", F.col("last").alias("_same")), ["user_id", "day"], "left")
    next_day = bought.select("user_id", F.date_sub("day", 1).alias("day"), F.col("first").alias("_next"))
    both = join_on_keys(same, next_day, ["user_id", "day"], "left")
    until = F.col("signed_up_at") + F.make_dt_interval(hours=F.lit(ANSWER_HOURS))
    answered = F.coalesce(F.col("_same") >= F.col("signed_up_at"), F.lit(False)) | F.coalesce(F.col("_next") <= until, F.lit(False))
    return both.select("user_id", "signed_up_at", answered.alias("answered"), "day")


def add_signups(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Record the signups and purchases of ``batch`` and judge again the signups of the days that they touch."""
    known = batch.where("user_id is not null and ts is not null and event_type is not null").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        greatest = known.agg(F.max("ts").alias("ts"))
        before = snapshots.latest_version(spark, f"{root}/greatest", below=batch_id)
        if before is not None:
            greatest = greatest.unionByName(spark.read.parquet(snapshots.version_path(f"{root}/greatest", before)))
        greatest.agg(F.max("ts").alias("ts")).write.mode("overwrite").parquet(snapshots.version_path(f"{root}/greatest", batch_id))
        own = known.where("event_type in ('signup', 'purchase')").withColumn("signup", F.col("event_type") == "signup")
        each = F.when(F.col("signup"), F.col("ts"))  # signups stay apart, a user's purchases of a day become one row
        own = own.groupBy("user_id", "signup", F.to_date("ts").alias("day"), each.alias("_at")).agg(
            F.min("ts").alias("first"), F.max("ts").alias("last")
        )
        own.drop("_at").repartitionByRange("day", "user_id").write.mode("overwrite").partitionBy("day").parquet(f"{root}/moments/batch={batch_id}")
        days = {r[0] for r in own.select("day").distinct().collect()}  # of one batch: few
    finally:
        known.unpersist()
    one = F.lit(1)
    touched = spark.createDataFrame([(d,) for d in days] or [(None,)], "day date")
    wanted = [r[0] for r in touched.select("day").union(touched.select(F.date_sub("day", one))).distinct().collect() if r[0]]
    needed = [r[0] for r in touched.select(F.explode(F.array(F.date_sub("day", one), "day", F.date_add("day", one)))).distinct().collect() if r[0]]
    moments = spark.read.schema(MOMENT_SCHEMA).parquet(f"{root}/moments").where(F.col("day").isin(needed) & (F.col("batch") <= batch_id))
    judged = judged_signups(moments).where(F.col("day").isin(wanted))
    table = f"{root}/signups"
    if snapshots.holds_all_parts(batch_id):
        rest = snapshots.read_parts(spark, table, SIGNUP_SCHEMA, "day", below=batch_id).where(~F.col("day").isin(wanted))
        judged = judged.unionByName(rest)
    judged.repartitionByRange("day", "user_id").write.mode("overwrite").partitionBy("day").parquet(snapshots.version_path(table, batch_id))


def read_unanswered(spark: SparkSession, root: str) -> DataFrame:
    """Signups whose day is over and that no purchase followed; a late purchase takes its signup back."""
    version = snapshots.latest_version(spark, f"{root}/signups")
    if version is None:
        return spark.createDataFrame([], "user_id BIGINT, signed_up_at TIMESTAMP_NTZ")
    now = spark.read.parquet(snapshots.version_path(f"{root}/greatest", version)).first()[0]
    over = F.col("signed_up_at") + F.make_dt_interval(hours=F.lit(ANSWER_HOURS)) < F.lit(now)
    signups = snapshots.read_parts(spark, f"{root}/signups", SIGNUP_SCHEMA, "day")
    return signups.where(over & ~F.col("answered")).select("user_id", "signed_up_at")


def stream_signups_without_purchase(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the events; return the users who signed up and bought nothing within a day."""
    out_dir = out_dir or run_dir(spark, "stream_signups_without_purchase")
    source = table_stream(spark, data_dir, "events", EVENTS_SCHEMA)
    follow(source, add_signups, out_dir, f"{out_dir}/checkpoint").awaitTermination()
    return read_unanswered(spark, out_dir)
