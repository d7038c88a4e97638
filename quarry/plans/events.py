"""Per-user event sequences: pair reconciliation, gains, runs, intervals,
leave-one-out products, day-to-day mixes, bracket-style nesting checks and
purchase-day islands.

Rows equal in all columns count once.  A user's sequence is ordered by
``ts, event_id, event_type, value, props`` ascending with NULLs first, and
``pos`` numbers it from 1; positions come from range buckets (see
``with_row_index``), so a very active user does not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sequences as seq
from quarry.operators.graphs import count_islands
from quarry.operators.columns import select_columns
from quarry.operators.custom import register_significant_changes
from quarry.operators.sketches import distinct_in_days, distinct_sketches
from quarry.operators.temporal import asof_join, interval_join
from quarry.session import run_dir
from quarry.sources.tables import read_table, replace_parts

SEQUENCE_ORDER = ["ts", "event_id", "event_type", "value", "props"]

# Fee charged per event (in cents) before looking for the best run.
EVENT_FEE_CENTS = 5000
# Reconciliation target: two amounts summing to 100.00.
PAIR_TARGET_CENTS = 10000
# Bracket kinds: (opening event type, closing event type).
NESTING_KINDS = {"A": ("signup", "purchase"), "B": ("view", "click")}

_POS_SQL = (
    "row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST, "
    "event_type NULLS FIRST, value NULLS FIRST, props NULLS FIRST)"
)


def event_sequences(spark: SparkSession, data_dir: str, required: str, *others: str) -> DataFrame:
    """Distinct events with a user and a non-null ``required`` column, numbered per user.

    Columns: ``user_id``, ``pos``, ``required`` and those named in ``others``.
    """
    events = read_table(spark, data_dir, "events").distinct()
    kept = events.where(F.col("user_id").isNotNull() & F.col(required).isNotNull())
    return seq.positions(kept, "user_id", SEQUENCE_ORDER, keep=[required, *others])


def known_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events that have a user, a time and a type."""
    return read_table(spark, data_dir, "events").distinct().dropna(subset=["user_id", "ts", "event_type"])


def cents(col: str = "value"):
    """Amount in whole cents, rounded half away from zero."""
    return F.round(F.col(col) * 100).cast("long")


AMOUNT_PAIR_MATCH_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL),
p AS (SELECT user_id, {_POS_SQL} AS pos, CAST(round(value * 100) AS BIGINT) AS cents FROM e),
m AS (SELECT b.user_id, a.pos AS i, b.pos AS j FROM p a JOIN p b
      ON a.user_id = b.user_id AND a.pos < b.pos AND a.cents + b.cents = {PAIR_TARGET_CENTS}),
f AS (SELECT user_id, min(j) AS j FROM m GROUP BY user_id)
SELECT f.user_id, max(m.i)::BIGINT AS first_pos, f.j::BIGINT AS second_pos
FROM f JOIN m ON m.user_id = f.user_id AND m.j = f.j GROUP BY f.user_id, f.j
"""


def amount_pair_match(spark: SparkSession, data_dir: str, target_cents: int = PAIR_TARGET_CENTS) -> DataFrame:
    """Per user, the earliest event whose amount completes a pair summing to the target,
    and the latest earlier partner."""
    rows = event_sequences(spark, data_dir, "value").withColumn("cents", cents())
    return seq.complement_pair(rows, "user_id", "pos", "cents", target_cents)


MAX_VALUE_GAIN_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL),
p AS (SELECT user_id, {_POS_SQL} AS pos, value FROM e)
SELECT b.user_id, greatest(coalesce(max(b.value - a.value), 0), 0)::DOUBLE AS max_gain
FROM p b LEFT JOIN p a ON a.user_id = b.user_id AND a.pos < b.pos GROUP BY b.user_id
"""


def max_value_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the largest rise of value from an earlier to a later event (0 when none)."""
    rows = event_sequences(spark, data_dir, "value")
    return seq.max_gain(rows, "user_id", "pos", "value", out="max_gain")


BEST_VALUE_RUN_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL),
p AS (SELECT user_id, {_POS_SQL} AS pos, CAST(round(value * 100) AS BIGINT) - {EVENT_FEE_CENTS} AS net FROM e),
c AS (SELECT user_id, pos, sum(net) OVER (PARTITION BY user_id ORDER BY pos) AS c FROM p)
SELECT user_id, max(d)::BIGINT AS best_run FROM (
    SELECT b.user_id, b.c - a.c AS d FROM c a JOIN c b ON a.user_id = b.user_id AND a.pos < b.pos
    UNION ALL SELECT user_id, c FROM c
) GROUP BY user_id
"""


def best_value_run(spark: SparkSession, data_dir: str, fee_cents: int = EVENT_FEE_CENTS) -> DataFrame:
    """Per user, the best total of (cents - fee) over any unbroken run of consecutive events."""
    rows = event_sequences(spark, data_dir, "value").withColumn("net", cents() - F.lit(fee_cents))
    return seq.max_contiguous_sum(rows, "user_id", "pos", "net", out="best_run")


MERGED_ACTIVITY_INTERVALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events
           WHERE user_id IS NOT NULL AND value IS NOT NULL AND value >= 0 AND ts IS NOT NULL),
i AS (SELECT user_id, ts AS s, ts + to_microseconds(CAST(round(value * 60000000) AS BIGINT)) AS t FROM e),
f AS (SELECT *, CASE WHEN s > max(t) OVER (PARTITION BY user_id ORDER BY s, t
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     OR row_number() OVER (PARTITION BY user_id ORDER BY s, t) = 1 THEN 1 ELSE 0 END AS o FROM i),
g AS (SELECT *, sum(o) OVER (PARTITION BY user_id ORDER BY s, t ROWS UNBOUNDED PRECEDING) AS span FROM f)
SELECT user_id, min(s) AS span_start, max(t) AS span_end, count(*)::BIGINT AS events FROM g GROUP BY user_id, span
"""


def merged_activity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, overlapping or touching intervals [ts, ts + value minutes] merged into maximal spans."""
    events = read_table(spark, data_dir, "events").distinct()
    kept = events.where(F.col("user_id").isNotNull() & F.col("value").isNotNull() & (F.col("value") >= 0))
    micros = F.round(F.col("value") * 60000000).cast("long")
    spans = kept.select("user_id", F.col("ts").alias("start"), F.timestamp_add("MICROSECOND", micros, "ts").alias("end"))
    return seq.merge_intervals(spans, "user_id", "start", "end").select("user_id", "span_start", "span_end", "events")


LEAVE_ONE_OUT_PRODUCT_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL),
p AS (SELECT user_id, CAST(ts AS DATE) AS day, {_POS_SQL} AS pos, event_id % 5 AS score FROM e)
SELECT a.user_id, a.day, a.pos::BIGINT AS pos, coalesce(product(b.score), 1)::DOUBLE AS product
FROM p a LEFT JOIN p b ON a.user_id = b.user_id AND a.day IS NOT DISTINCT FROM b.day AND a.pos <> b.pos
GROUP BY a.user_id, a.day, a.pos
"""


def leave_one_out_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, the product of a score (event_id mod 5) over the other events of its user-day.

    ``pos`` is the event's position in its user's whole sequence; events
    without a timestamp form one group of their own per user.
    """
    rows = event_sequences(spark, data_dir, "value", "ts", "event_id").select(
        "user_id", F.to_date("ts").alias("day"), "pos", F.pmod("event_id", F.lit(5)).alias("score")
    )
    return seq.leave_one_out_product(rows, ["user_id", "day"], "score").select("user_id", "day", "pos", "product")


SAME_DAY_TYPE_MULTISET_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT user_id, CAST(ts AS DATE) AS day, list_sort(list(event_type)) AS mix FROM e GROUP BY 1, 2),
n AS (SELECT user_id, day, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS next_day,
             lead(mix) OVER (PARTITION BY user_id ORDER BY day) AS next_mix, mix FROM d)
SELECT user_id, day, next_day, mix = next_mix AS same_mix FROM n WHERE next_day IS NOT NULL
"""


def same_day_type_multiset(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user-day with a later active day: is the multiset of event types the same as on the next one?

    Works on counts per (user, day, type): the next day comes from a window
    over a user's active days, and the comparison is a signed sum per type.
    """
    events = read_table(spark, data_dir, "events").distinct()
    # an event without a timestamp belongs to no calendar day
    kept = events.where(F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & F.col("ts").isNotNull())
    counts = kept.groupBy("user_id", F.to_date("ts").alias("day"), "event_type").agg(F.count(F.lit(1)).alias("n"))
    days = counts.select("user_id", "day").distinct()
    from pyspark.sql import Window

    pairs = days.withColumn("next_day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))).where(
        F.col("next_day").isNotNull()
    )
    this_day = pairs.join(counts, ["user_id", "day"])
    next_counts = counts.withColumnRenamed("day", "next_day")
    next_day = pairs.join(next_counts, ["user_id", "next_day"])
    same = seq.multiset_match(this_day, next_day, ["user_id", "day", "next_day"], "event_type", weight="n", out="same_mix")
    return same.select("user_id", "day", "next_day", "same_mix")


BALANCED_EVENT_NESTING_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL),
p AS (SELECT user_id, CAST(ts AS DATE) AS day, {_POS_SQL} AS pos, event_type FROM e),
b AS (SELECT user_id, day, pos, event_type IN ('signup', 'view') AS is_open,
             CASE WHEN event_type IN ('signup', 'purchase') THEN 'A' ELSE 'B' END AS kind
      FROM p WHERE event_type IN ('signup', 'purchase', 'view', 'click')),
d AS (SELECT *, sum(CASE WHEN is_open THEN 1 ELSE -1 END) OVER (PARTITION BY user_id, day ORDER BY pos) AS depth FROM b),
l AS (SELECT *, CASE WHEN is_open THEN depth ELSE depth + 1 END AS lvl FROM d),
k AS (SELECT *, is_open OR (coalesce(lag(is_open) OVER w, false) AND lag(kind) OVER w = kind) AS ok
      FROM l WINDOW w AS (PARTITION BY user_id, day, lvl ORDER BY pos))
SELECT user_id, day, min(depth) >= 0 AND sum(CASE WHEN is_open THEN 1 ELSE -1 END) = 0 AND bool_and(ok) AS valid
FROM k GROUP BY user_id, day
"""


def balanced_event_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user-day: are signup/purchase (kind A) and view/click (kind B) properly nested like brackets?"""
    rows = event_sequences(spark, data_dir, "event_type", "ts").withColumn("day", F.to_date("ts"))
    opens = {o: k for k, (o, _) in NESTING_KINDS.items()}
    closes = {c: k for k, (_, c) in NESTING_KINDS.items()}
    kinds = {**opens, **closes}
    tagged = rows.where(F.col("event_type").isin(list(kinds))).select(
        "user_id", "day", "pos",
        F.col("event_type").isin(list(opens)).alias("is_open"),
        F.try_element_at(F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv]), F.col("event_type")).alias("kind"),
    )
    return seq.balanced_nesting(tagged, ["user_id", "day"], "pos", "kind", "is_open")


LONGEST_TYPE_STREAK_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL),
p AS (SELECT user_id, {_POS_SQL} AS pos, event_type FROM e),
g AS (SELECT *, pos - row_number() OVER (PARTITION BY user_id, event_type ORDER BY pos) AS g FROM p),
c AS (SELECT *, count(*) OVER (PARTITION BY user_id, event_type ORDER BY g RANGE BETWEEN 1 PRECEDING AND CURRENT ROW) AS c
      FROM g)
SELECT user_id, least(count(*), max(c) + 1)::BIGINT AS longest FROM c GROUP BY user_id
"""


def longest_type_streak(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Per user, the longest run of consecutive events where all but ``k`` share one type."""
    rows = event_sequences(spark, data_dir, "event_type")
    return seq.longest_streak(rows, "user_id", "pos", "event_type", k, out="longest")


LONGEST_DISTINCT_TYPE_RUN_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL),
p AS (SELECT user_id, {_POS_SQL} AS pos, event_type FROM e),
q AS (SELECT *, coalesce(lag(pos) OVER (PARTITION BY user_id, event_type ORDER BY pos), 0) AS prev FROM p),
r AS (SELECT *, pos - max(prev) OVER (PARTITION BY user_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS len FROM q)
SELECT user_id, max(len)::BIGINT AS longest FROM r GROUP BY user_id
"""


def longest_distinct_type_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the longest run of consecutive events with pairwise different types."""
    rows = event_sequences(spark, data_dir, "event_type")
    return seq.longest_distinct_run(rows, "user_id", "pos", "event_type", out="longest")


PURCHASE_DAY_ISLANDS_SQL = """
WITH RECURSIVE c AS (
    SELECT DISTINCT user_id AS u, CAST(ts AS DATE) AS d FROM events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
),
e AS (SELECT a.u AS au, a.d AS ad, b.u AS bu, b.d AS bd FROM c a JOIN c b
      ON (a.u = b.u AND abs(a.d - b.d) = 1) OR (a.d = b.d AND abs(a.u - b.u) = 1)),
lab(u, d, lu, ld) AS (
    SELECT u, d, u, d FROM c
    UNION
    SELECT e.bu, e.bd, lab.lu, lab.ld FROM lab JOIN e ON lab.u = e.au AND lab.d = e.ad
),
comp AS (SELECT u, d, min((lu, ld)) AS k FROM lab GROUP BY u, d),
sizes AS (SELECT k, count(*) AS n FROM comp GROUP BY k)
SELECT (SELECT count(*) FROM c)::BIGINT AS cells, count(*)::BIGINT AS islands, coalesce(max(n), 0)::BIGINT AS largest
FROM sizes
"""


def purchase_day_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells, islands and largest island of the (user, day) grid of purchases, 4-connected."""
    events = read_table(spark, data_dir, "events")
    cells = events.where(
        (F.col("event_type") == "purchase") & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    ).select(
        "user_id", F.unix_date(F.to_date("ts")).cast("long").alias("day")
    )
    islands = count_islands(cells, "user_id", "day")
    return islands.select(
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
        F.coalesce("islands", F.lit(0)).cast("long").alias("islands"),
        F.coalesce("largest", F.lit(0)).cast("long").alias("largest"),
    )


_KNOWN_SQL = "SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL"

PURCHASES_WITH_LAST_VIEW_SQL = f"""
WITH e AS ({_KNOWN_SQL}),
p AS (SELECT * FROM e WHERE event_type = 'purchase'),
m AS (SELECT p.*, max({{'ts': v.ts, 'id': v.event_id}}) AS seen
      FROM p LEFT JOIN e v ON v.event_type = 'view' AND v.user_id = p.user_id AND v.ts < p.ts GROUP BY ALL)
SELECT event_id AS purchase_id, user_id, ts AS purchased_at, value, seen.id AS view_id, seen.ts AS viewed_at FROM m
"""


def purchases_with_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with the last thing that its user viewed before it, however long ago."""
    events = known_events(spark, data_dir)
    purchase = {"event_id": "purchase_id", "user_id": "user_id", "ts": "purchased_at", "value": "value"}
    purchases = select_columns(events.where("event_type = 'purchase'"), purchase)
    views = select_columns(events.where("event_type = 'view'"), {"user_id": "user_id", "event_id": "view_id", "ts": "viewed_at"})
    return asof_join(purchases, views, ["user_id"], "purchased_at", "viewed_at", ties=["view_id"])


CLICKS_BEFORE_PURCHASE_SQL = f"""
WITH e AS ({_KNOWN_SQL})
SELECT p.user_id, p.event_id AS purchase_id, p.ts AS purchased_at, c.event_id AS click_id, c.ts AS clicked_at
FROM e p JOIN e c ON c.user_id = p.user_id AND c.ts >= p.ts - INTERVAL 6 HOURS AND c.ts < p.ts
WHERE p.event_type = 'purchase' AND c.event_type = 'click'
"""


def clicks_before_purchase(spark: SparkSession, data_dir: str, hours: int = 6) -> DataFrame:
    """Every click in the ``hours`` before a purchase of the same user, to see which clicks lead to sales."""
    events = known_events(spark, data_dir)
    purchase = {"user_id": "user_id", "event_id": "purchase_id", "ts": "purchased_at"}
    purchases = select_columns(events.where("event_type = 'purchase'"), purchase)
    clicks = select_columns(events.where("event_type = 'click'"), {"user_id": "user_id", "event_id": "click_id", "ts": "clicked_at"})
    start = F.col("purchased_at") - F.make_dt_interval(hours=F.lit(hours))
    return interval_join(purchases, clicks, ["user_id"], start, F.col("purchased_at"), "clicked_at", hours * 3600)


# Least change of a value, in cents, that is worth keeping.
LEAST_CHANGE_CENTS = 2000


def significant_value_changes(spark: SparkSession, data_dir: str, least_cents: int = LEAST_CHANGE_CENTS) -> DataFrame:
    """Each user's first value, and every later one that lies at least ``least_cents`` from the last one kept.

    Runs as a table function in SQL, on the events divided by user and in order.
    """
    register_significant_changes(spark, "significant_changes", "user_id BIGINT, pos BIGINT, ts TIMESTAMP_NTZ, cents BIGINT", "cents")
    values = event_sequences(spark, data_dir, "value", "ts").select("user_id", "pos", "ts", cents().alias("cents"))
    return spark.sql(
        f"SELECT * FROM significant_changes(TABLE({{values}}) PARTITION BY user_id ORDER BY (pos), {int(least_cents)})", values=values
    )


SUMMARY_SCHEMA = "sketch BINARY, day DATE"
PERIODS = (1, 7, 30)

ACTIVE_USERS_BY_PERIOD_EXACT_SQL = """
WITH e AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM e)
SELECT d.day, count(DISTINCT user_id) FILTER (e.day = d.day) AS users_1d, count(DISTINCT user_id) FILTER (e.day > d.day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM d LEFT JOIN e ON e.day <= d.day AND e.day > d.day - 30 GROUP BY d.day
"""


def store_daily_users(events: DataFrame, summaries: str) -> None:
    """Store one small summary of active users for each day of ``events``, in place of earlier ones of those days."""
    replace_parts(distinct_sketches(events.withColumn("day", F.to_date("ts")), "day", "user_id"), summaries, "day")


def active_users(spark: SparkSession, summaries: str, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """About how many users were active in the periods that end with each day, from stored summaries alone."""
    stored = spark.read.schema(SUMMARY_SCHEMA).parquet(summaries)
    ends = stored.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    counts = distinct_in_days(stored, days, periods)
    return counts.select("day", *[F.col(f"last_{n}").alias(f"users_{n}d") for n in periods])


def active_users_by_period(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Users active in the day, week and month up to each date, with an error of a few percent at most."""
    summaries = summaries or f"{run_dir(spark, 'active_users')}/summaries"
    store_daily_users(read_table(spark, data_dir, "events"), summaries)
    return active_users(spark, summaries)
