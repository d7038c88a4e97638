import datetime
import os

import pytest

from quarry.plans import events, names, staff
from tests.oracle import assert_same, duckdb_frame, spark_rows


def test_broken_references_match_sql(spark, table_dir):
    assert_same(staff.broken_references(spark, table_dir), staff.BROKEN_REFERENCES_SQL, table_dir)


def test_published_counts_and_a_new_delivery_of_one_year(spark, table_dir, tmp_path):
    table = str(tmp_path / "published")
    for _ in range(2):  # the second run replaces the first
        assert_same(names.publish_name_counts(spark, table_dir, table), names.PUBLISH_NAME_COUNTS_SQL, table_dir)

    def files() -> dict[str, int]:
        found = [(folder, name) for folder, _, own in os.walk(table) for name in own if name.endswith(".parquet")]
        return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, name in found}

    before = files()
    year = names.name_counts(spark, table_dir).where("year = 2010")
    names.publish_counts(year.unionByName(year), table)
    after = files()
    assert {p: t for p, t in before.items() if "year=2010" not in p} == {p: t for p, t in after.items() if "year=2010" not in p}
    published = spark.read.schema(names.PUBLISHED_SCHEMA).parquet(table)
    assert published.where("year = 2010").count() == 2 * year.count()
    with pytest.raises(KeyError, match="row_no"):
        names.publish_counts(year.drop("row_no"), table)


def within_bound(found: int, exact: int) -> bool:
    return abs(found - exact) <= max(1, exact * 0.05) and (exact or not found)


def test_active_users_within_bound(spark, table_dir, tmp_path):
    found = spark_rows(events.active_users_by_period(spark, table_dir, str(tmp_path)))
    exact = duckdb_frame(events.ACTIVE_USERS_BY_PERIOD_EXACT_SQL, table_dir)
    want = sorted(tuple(r) for r in exact.itertuples(index=False, name=None))
    assert [r[0] for r in found] == [r[0].to_datetime64() for r in want]
    assert all(within_bound(a, b) for f, w in zip(found, want) for a, b in zip(f[1:], w[1:]))


def test_summaries_of_many_users_replace_single_days(spark, tmp_path):
    def day(n: int, first: int, last: int):
        return spark.range(first, last).selectExpr("id AS user_id", f"timestamp_ntz'2026-02-{n:02d} 12:00:00' AS ts")

    root = str(tmp_path)
    events.store_daily_users(day(1, 0, 40_000).unionByName(day(4, 20_000, 90_000)), root)
    events.store_daily_users(day(4, 30_000, 60_000), root)
    found = {r.day.day: (r.users_1d, r.users_3d, r.users_4d) for r in events.active_users(spark, root, (1, 3, 4)).collect()}
    exact = {1: (40_000,) * 3, 2: (0, 40_000, 40_000), 3: (0, 40_000, 40_000), 4: (30_000, 30_000, 60_000)}
    assert found.keys() == exact.keys()
    assert all(within_bound(a, b) for d in exact for a, b in zip(found[d], exact[d]))


def test_significant_changes_one_by_one(spark, table_dir):
    least = 2_000
    values = events.event_sequences(spark, table_dir, "value", "ts").select("user_id", "pos", "ts", events.cents().alias("cents"))
    want, kept = [], {}
    for user, pos, ts, cents in sorted(map(tuple, values.collect()), key=lambda r: r[:2]):
        if user not in kept or abs(cents - kept[user]) >= least:
            kept[user] = cents
            want.append((user, pos, ts, cents))
    assert sorted(map(tuple, events.significant_value_changes(spark, table_dir, least).collect()), key=lambda r: r[:2]) == want


def test_significant_changes_of_one_user(spark, tmp_path):
    # made-up values: of 5, 7, 8, 6 and 5, a change of 3 keeps 5, 8 and 5
    start = datetime.datetime(2026, 1, 1)
    rows = [(k, start + datetime.timedelta(hours=k), 1, "view", v / 100, None) for k, v in enumerate([5, 7, 8, 6, 5])]
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "events.parquet"))
    found = events.significant_value_changes(spark, str(tmp_path), 3).collect()
    assert sorted((r.pos, r.cents) for r in found) == [(1, 5), (3, 8), (5, 5)]
