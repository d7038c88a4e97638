import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import uploads as batch_uploads
from quarry.sources import filestore, snapshots
from quarry.streaming import order_revenue, reading_streaks, visits
from quarry.streaming import uploads as upload_stream
from quarry.streaming.sources import table_stream
from tests.oracle import assert_same, spark_rows


def _split_into_files(table_dir, name, order_by, parts, folder):
    """Write table ``name`` as ``parts`` files in ``order_by`` order, the way it would arrive."""
    table = pq.read_table(os.path.join(table_dir, f"{name}.parquet")).sort_by(order_by)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    return paths


def test_upload_stream_equals_batch(spark, table_dir, tmp_path):
    streamed = upload_stream.stream_upload_ingest(spark, table_dir, str(tmp_path / "s"))
    batch = batch_uploads.ingest_uploads(spark, table_dir, str(tmp_path / "b"))
    assert spark_rows(streamed) == spark_rows(batch)


def test_upload_stream_survives_restart(spark, table_dir, tmp_path):
    staged = tmp_path / "arrivals"
    staged.mkdir()
    pending = tmp_path / "pending"
    pending.mkdir()
    paths = _split_into_files(table_dir, "uploads", [("received_at", "ascending")], 4, str(pending))
    out = tmp_path / "out"
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.link(p, staged / os.path.basename(p))
        source = table_stream(spark, str(staged), "uploads", upload_stream.UPLOADS_SCHEMA, files_per_batch=1)
        query = upload_stream.ingest_upload_stream(source, f"{out}/store", f"{out}/quarantine", f"{out}/checkpoint")
        query.awaitTermination()
    assert snapshots.versions(spark, f"{out}/store/index") == [1, 2, 3, 4]
    store = filestore.read_store(spark, f"{out}/store")
    batch = batch_uploads.ingest_uploads(spark, table_dir, str(tmp_path / "b"))
    assert spark_rows(store) == spark_rows(batch)


def test_hourly_revenue_stream_matches_sql(spark, table_dir, tmp_path):
    result = order_revenue.stream_item_revenue_hourly(spark, table_dir, str(tmp_path))
    assert_same(result, order_revenue.STREAM_ITEM_REVENUE_HOURLY_SQL, table_dir)


def test_hourly_revenue_stream_restart_and_split_copies(spark, table_dir, tmp_path):
    staged = tmp_path / "arrivals"
    staged.mkdir()
    pending = tmp_path / "pending"
    pending.mkdir()
    # many small files in export order: copies of a line can land in different files
    paths = _split_into_files(table_dir, "order_lines", [("line_no", "ascending")], 9, str(pending))
    out = tmp_path / "out"
    for batch in (paths[:3], paths[3:7], paths[7:]):
        for p in batch:
            os.link(p, staged / os.path.basename(p))
        source = table_stream(spark, str(staged), "order_lines", order_revenue.ORDER_LINES_SCHEMA, files_per_batch=1)
        query = order_revenue.maintain_hourly_revenue(source, str(out), f"{out}/checkpoint")
        query.awaitTermination()
    assert snapshots.versions(spark, f"{out}/hourly") == list(range(9))
    assert_same(order_revenue.read_hourly_revenue(spark, str(out)), order_revenue.STREAM_ITEM_REVENUE_HOURLY_SQL, table_dir)


def test_hourly_revenue_replayed_batch_rewrites_its_version(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    root = str(tmp_path)
    order_revenue.merge_lines(spark, root, lines.where("line_no <= 20000"), 0)
    order_revenue.merge_lines(spark, root, lines.where("line_no > 20000"), 1)
    once = spark_rows(order_revenue.read_hourly_revenue(spark, root))
    assert_same(order_revenue.read_hourly_revenue(spark, root), order_revenue.STREAM_ITEM_REVENUE_HOURLY_SQL, sf001)
    # replaying batch 1 (as after a failure before its commit) must not count its lines twice
    order_revenue.merge_lines(spark, root, lines.where("line_no > 20000"), 1)
    assert spark_rows(order_revenue.read_hourly_revenue(spark, root)) == once


def test_hourly_revenue_batch_writes_only_the_days_it_touches(spark, tmp_path):
    # made-up order lines of two days; the second batch brings a late line of the first day
    def batch(*lines):
        rows = [(n, 1, "bowl", None, "$2.00", datetime.datetime(2026, 3, day, 9), n) for n, day in lines]
        return spark.createDataFrame(rows, order_revenue.ORDER_LINES_SCHEMA)

    root = str(tmp_path)
    order_revenue.merge_lines(spark, root, batch((1, 1), (2, 2)), 0)
    order_revenue.merge_lines(spark, root, batch((3, 1)), 1)
    assert [p.name for p in (tmp_path / "hourly" / "v=1").glob("order_date=*")] == ["order_date=2026-03-01"]
    got = {r.hour.day: (float(r.revenue), r.lines) for r in order_revenue.read_hourly_revenue(spark, root).collect()}
    assert got == {1: (4.0, 2), 2: (2.0, 1)}


def test_stream_reads_a_table_folder(spark, sf001, tmp_path):
    folder = tmp_path / "tables"
    spark.read.parquet(f"{sf001}/uploads.parquet").repartition(3).write.parquet(str(folder / "uploads.parquet"))
    streamed = upload_stream.stream_upload_ingest(spark, str(folder), str(tmp_path / "s"))
    batch = batch_uploads.ingest_uploads(spark, sf001, str(tmp_path / "b"))
    assert spark_rows(streamed) == spark_rows(batch)


def test_reading_streaks_match_sql(spark, table_dir, tmp_path):
    result = reading_streaks.stream_reading_streaks(spark, table_dir, str(tmp_path))
    assert_same(result, reading_streaks.STREAM_READING_STREAKS_SQL, table_dir)


def test_reading_streaks_survive_restarts(spark, sf001, tmp_path):
    arrived, pending, out = tmp_path / "arrived", tmp_path / "pending", tmp_path / "out"
    arrived.mkdir()
    pending.mkdir()
    paths = _split_into_files(sf001, "readings", [("id", "ascending")], 6, str(pending))
    for batch in (paths[:1], paths[1:4], paths[4:]):
        for p in batch:
            os.link(p, arrived / os.path.basename(p))
        source = table_stream(spark, str(arrived), "readings", reading_streaks.READINGS_SCHEMA, files_per_batch=1)
        reading_streaks.watch_streaks(source, f"{out}/streaks", f"{out}/checkpoint").awaitTermination()
    assert snapshots.versions(spark, f"{out}/streaks") == list(range(6))
    assert_same(reading_streaks.read_streaks(spark, f"{out}/streaks"), reading_streaks.STREAM_READING_STREAKS_SQL, sf001)


def test_a_streak_in_several_pieces_is_one(spark, tmp_path):
    # made-up readings: 7 at ids 1 to 4 in three batches, a gap, a null, and an open end
    batches = [[(1, 7), (2, 7)], [(3, 7)], [(4, 7), (6, 7), (7, 7), (8, None), (9, 7)], [], [(10, 7), (11, 7)]]
    for n, order in enumerate([(0, 1, 1, 2, 3, 4, 4), (4, 2, 0, 3, 1), (3, 1, 4, 0, 2, 2)]):
        root, sent = str(tmp_path / f"streaks{n}"), []
        for k in order:  # a batch that is sent again is a replay of the last one
            sent += [] if k in sent else [k]
            reading_streaks.extend_streaks(spark, root, spark.createDataFrame(batches[k], reading_streaks.READINGS_SCHEMA), len(sent) - 1)
        assert spark_rows(reading_streaks.read_streaks(spark, root)) == [(1, 4, 7, 4), (9, 11, 7, 3)]


def test_runs_that_span_blocks_are_put_together(spark):
    # made-up readings: one number at ids -5 to 24, then another
    rows = spark.createDataFrame([(i, 1 if i < 25 else 2) for i in range(-5, 31)], reading_streaks.READINGS_SCHEMA)
    assert spark_rows(reading_streaks.joined_runs(reading_streaks.runs(rows, block_ids=7))) == [(-5, 24, 1), (25, 30, 2)]


FOLLOWED = [
    (visits.add_events, visits.read_visits, visits.STREAM_USER_SESSIONS_SQL),
    (visits.add_signups, visits.read_unanswered, visits.STREAM_SIGNUPS_WITHOUT_PURCHASE_SQL),
]


@pytest.mark.parametrize("add,read,sql", FOLLOWED, ids=["visits", "signups"])
def test_events_in_any_order_with_restarts_and_replays(spark, table_dir, tmp_path, monkeypatch, add, read, sql):
    monkeypatch.setattr(snapshots, "FULL_EVERY", 3)
    events = spark.read.parquet(f"{table_dir}/events.parquet")
    parts = events.withColumn("part", F.pmod(F.hash("event_id", "props"), F.lit(4)))
    root = str(tmp_path)
    for batch, part in enumerate([2, 0, 3, 1]):
        own = parts.where(F.col("part") == part).drop("part")
        again = events.where("event_id % 50 = 0") if batch else own  # copies that come in several batches
        add(spark, root, own.unionByName(again), batch)
    add(spark, root, own.unionByName(again), batch)
    assert_same(read(spark, root), sql, table_dir)


@pytest.mark.parametrize("job,sql", [
    (visits.stream_user_sessions, visits.STREAM_USER_SESSIONS_SQL),
    (visits.stream_signups_without_purchase, visits.STREAM_SIGNUPS_WITHOUT_PURCHASE_SQL),
])
def test_event_streams_match_sql(spark, sf001, tmp_path, job, sql):
    assert_same(job(spark, sf001, str(tmp_path)), sql, sf001)


def test_nothing_arrived_yet(spark, tmp_path):
    for add, read, _ in FOLLOWED:
        root = str(tmp_path / add.__name__)
        assert read(spark, root).count() == 0
        add(spark, root, spark.createDataFrame([], visits.EVENTS_SCHEMA), 0)
        assert read(spark, root).count() == 0


def test_visits_survive_restarts(spark, sf001, tmp_path):
    arrived, pending, out = tmp_path / "arrived", tmp_path / "pending", tmp_path / "out"
    arrived.mkdir()
    pending.mkdir()
    paths = _split_into_files(sf001, "events", [("ts", "descending")], 4, str(pending))
    for batch in (paths[1:3], [], paths[:1] + paths[3:]):
        for p in batch:
            os.link(p, arrived / os.path.basename(p))
        source = table_stream(spark, str(arrived), "events", visits.EVENTS_SCHEMA)
        visits.follow(source, visits.add_events, str(out), f"{out}/checkpoint").awaitTermination()
    assert snapshots.versions(spark, f"{out}/visits") == [0, 1]  # all files that have arrived make one batch
    assert_same(visits.read_visits(spark, str(out)), visits.STREAM_USER_SESSIONS_SQL, sf001)
