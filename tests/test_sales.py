import itertools
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import sketches, temporal
from quarry.operators.custom import Aggregate, aggregate_by
from quarry.plans import events, sales
from tests.oracle import assert_same, duckdb_frame, spark_rows

CASES = [
    (sales.revenue_subtotals, sales.REVENUE_SUBTOTALS_SQL),
    (sales.kitchen_load_at_order, sales.KITCHEN_LOAD_AT_ORDER_SQL),
    (sales.custom_aggregate_per_item, sales.CUSTOM_AGGREGATE_PER_ITEM_SQL),
    (sales.unit_price_revenue, sales.UNIT_PRICE_REVENUE_SQL),
    (events.purchases_with_last_view, events.PURCHASES_WITH_LAST_VIEW_SQL),
    (events.clicks_before_purchase, events.CLICKS_BEFORE_PURCHASE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), sql, table_dir)


def test_frequent_combinations_within_bounds(spark, table_dir):
    exact = duckdb_frame(
        "SELECT lower(trim(item_name, ' ')) AS i, choice_description AS c, count(*) AS n FROM order_lines GROUP BY ALL", table_dir
    )
    counts = {(i, c if isinstance(c, str) else None): n for i, c, n in exact.itertuples(index=False)}
    rows = sum(counts.values())
    found = {(r.item_name, r.choice_description): r.approx_lines for r in sales.frequent_menu_combinations(spark, table_dir).collect()}
    assert {k for k, n in counts.items() if n >= rows / 1_000} <= set(found)
    assert all(counts[k] >= rows / 2_000 and abs(n - counts[k]) <= rows / 2_000 for k, n in found.items())


def test_frequent_values_among_more_than_a_sketch_tracks(spark):
    often = spark.range(30_000).selectExpr("concat('v', id % 20) as v")
    rare = spark.range(400_000).selectExpr("concat('x', id) as v")
    found = sketches.frequent_values(often.unionByName(rare).repartition(70), "v", 1 / 1_000, 430_000).collect()
    assert {r.value for r in found} == {f"v{k}" for k in range(20)}
    assert all(1_500 <= r.approx_rows <= 1_500 + 430_000 / 4_000 for r in found)


TIMED = "who string, at int, id int"


@pytest.mark.parametrize("chunk_rows", [2, 100_000])
@pytest.mark.parametrize("same", [False, True])
def test_asof_join_with_nulls_and_ties(spark, chunk_rows, same):
    rng = random.Random(5)
    left = [(rng.choice(["a", "a", "a", "b", None]), rng.choice([None, *range(12)]), k) for k in range(120)] + [("a", 3, 7)] * 3
    right = [(rng.choice(["a", "b", None]), rng.choice([None, *range(12)]), k) for k in range(40)]
    got = temporal.asof_join(
        spark.createDataFrame(left, TIMED), spark.createDataFrame(right, "who string, seen int, thing int"),
        ["who"], "at", "seen", ties=["thing"], or_same_time=same, chunk_rows=chunk_rows,
    )
    want = []
    for who, at, id in left:
        near = [(s, t) for w, s, t in right if None not in (who, at, w, s) and w == who and (s < at or same and s == at)]
        want.append((who, at, id, *max(near, default=(None, None))))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    with pytest.raises(ValueError, match="both sides"):
        temporal.asof_join(got, got, ["who"], "at", "at")


@pytest.mark.parametrize("chunk_rows", [3, 100_000])
def test_interval_totals_with_nulls_and_ties(spark, chunk_rows):
    rng = random.Random(6)
    left = [(rng.choice(["a", "b", None]), rng.choice([None, *range(20)]), k) for k in range(60)]
    right = [(rng.choice(["a", "a", "b", None]), rng.choice([None, *range(20)]), rng.choice([None, 1, 2])) for _ in range(90)]
    got = temporal.interval_totals(
        spark.createDataFrame(left, TIMED), spark.createDataFrame(right, "who string, t int, n int"),
        F.col("at") - 4, F.col("at"), "t", ["n"], on=["who"], chunk_rows=chunk_rows,
    )
    want = []
    for who, at, id in left:
        inside = [n or 0 for w, t, n in right if w == who and None not in (at, t) and at - 4 <= t < at]
        want.append((who, at, id, sum(inside)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_interval_join_finds_each_pair_once(spark):
    stay = spark.createDataFrame([(1, "a", 0, 7_300), (2, "a", 3_600, 3_600), (3, None, 0, 9_000), (4, "b", 10, 20)], "id int, who string, s int, e int")
    seen = spark.createDataFrame([(k, w, t) for k, (w, t) in enumerate(itertools.product(["a", "b", None], [0, 3_599, 3_600, 7_300, None]))], "n int, who string, t int")
    stay = stay.selectExpr("id", "who", "timestamp_ntz'2026-03-01' + make_dt_interval(0,0,0,s) as s", "timestamp_ntz'2026-03-01' + make_dt_interval(0,0,0,e) as e")
    seen = seen.selectExpr("n", "who", "timestamp_ntz'2026-03-01' + make_dt_interval(0,0,0,t) as t")
    met = temporal.interval_join(stay, seen, ["who"], F.col("s"), F.col("e"), "t", 600)
    assert sorted((r.id, r.n) for r in met.collect()) == [(1, 0), (1, 1), (1, 2)]


def test_any_aggregate_in_four_parts(spark):
    rows = [(k % 3 or None, k) for k in range(200)]  # keys None, 1 and 2 have values 0 to 198, 1 to 199 and 2 to 197
    span = Aggregate(lambda: [], lambda s, x: sorted({*s, x})[:1] + sorted({*s, x})[-1:], lambda a, b: [min(a + b), max(a + b)], lambda s: s[-1] - s[0])
    got = aggregate_by(spark.createDataFrame(rows, "k long, v long").repartition(9), "k", "v", span, "long")
    assert spark_rows(got) == [(1, 198), (2, 195), (None, 198)]
    assert aggregate_by(spark.createDataFrame([], "k long, v long"), "k", "v", span, "long").count() == 0
