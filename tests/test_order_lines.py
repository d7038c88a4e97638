from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry.functions import parse_currency, ungroup_thousands
from quarry.operators.ordering import top_k_groups
from quarry.plans import order_lines as ol
from tests.oracle import assert_same, duckdb_frame, spark_rows

CASES = [
    (ol.order_overview, ol.ORDER_OVERVIEW_SQL),
    (ol.average_revenue_per_order, ol.AVERAGE_REVENUE_PER_ORDER_SQL),
    (ol.order_totals_scatter, ol.ORDER_TOTALS_SCATTER_SQL),
    (ol.top_items_by_quantity, ol.TOP_ITEMS_BY_QUANTITY_SQL),
    (ol.top_items_by_average_price, ol.TOP_ITEMS_BY_AVERAGE_PRICE_SQL),
    (ol.most_ordered_item, ol.MOST_ORDERED_ITEM_SQL),
    (ol.most_ordered_choice, ol.MOST_ORDERED_CHOICE_SQL),
    (ol.item_quantity_totals, ol.ITEM_QUANTITY_TOTALS_SQL),
    (ol.item_line_counts, ol.ITEM_LINE_COUNTS_SQL),
    (ol.distinct_menu_combinations, ol.DISTINCT_MENU_COMBINATIONS_SQL),
    (ol.expensive_unique_items, ol.EXPENSIVE_UNIQUE_ITEMS_SQL),
    (ol.item_unit_prices, ol.ITEM_UNIT_PRICES_SQL),
    (ol.quantity_at_max_price, ol.QUANTITY_AT_MAX_PRICE_SQL),
    (ol.topping_counts, ol.TOPPING_COUNTS_SQL),
    (ol.most_common_topping, ol.MOST_COMMON_TOPPING_SQL),
    (ol.order_lines_profile, ol.ORDER_LINES_PROFILE_SQL),
    (ol.order_lines_head, ol.ORDER_LINES_HEAD_SQL),
    (ol.order_lines_tail, ol.ORDER_LINES_TAIL_SQL),
    (ol.order_lines_row_index, ol.ORDER_LINES_ROW_INDEX_SQL),
    (ol.order_lines_sorted_by_item, ol.ORDER_LINES_SORTED_BY_ITEM_SQL),
    (ol.repeated_items_in_order, ol.REPEATED_ITEMS_IN_ORDER_SQL),
    (ol.identical_baskets, ol.IDENTICAL_BASKETS_SQL),
    (ol.price_summary, ol.PRICE_SUMMARY_SQL),
    (ol.multi_unit_line_totals, ol.MULTI_UNIT_LINE_TOTALS_SQL),
    (ol.daily_order_revenue, ol.DAILY_ORDER_REVENUE_SQL),
    (ol.item_order_totals, ol.ITEM_ORDER_TOTALS_SQL),
    (ol.items_bought_together, ol.ITEMS_BOUGHT_TOGETHER_SQL),
    (ol.price_meaning_check, ol.PRICE_MEANING_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), sql, table_dir)


def test_ingest_writes_clean_and_quarantine(spark, table_dir, tmp_path):
    out = str(tmp_path / "ingest")
    clean = ol.ingest_order_lines(spark, table_dir, out)
    assert_same(clean, ol.INGEST_ORDER_LINES_SQL, table_dir)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    raw = spark.read.parquet(f"{table_dir}/order_lines.parquet").distinct()
    assert quarantine.count() + clean.count() == raw.count()
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} <= {"price_missing", "price_unparseable"}
    first = sorted(tuple(r) for r in clean.collect())
    # a second run over the same input leaves the same table
    again = ol.ingest_order_lines(spark, table_dir, out)
    assert sorted(tuple(r) for r in again.collect()) == first


def most_lines_in_a_task(lines) -> int:
    return lines.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


def test_lines_per_task_do_not_grow_with_the_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(ol, "LINES_PER_TASK", 1_000)
    raw = ol.raw_lines(spark, sf001)  # 49,000 lines
    assert most_lines_in_a_task(ol.distinct_lines(raw, "quantity", "item_price")) < 2_000
    assert most_lines_in_a_task(ol.per_order_lines(raw, "quantity", "item_price")) < 2_000


def test_average_revenue_shuffles_lines_once(spark, sf001, capsys):
    ol.average_revenue_per_order(spark, sf001).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_repeated_items_shuffle_lines_once(spark, sf001, capsys):
    ol.repeated_items_in_order(spark, sf001).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_clean_lines_per_task_do_not_grow_with_the_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(ol, "LINES_PER_TASK", 1_000)
    clean, _ = ol.clean_order_lines(ol.raw_lines(spark, sf001))
    assert most_lines_in_a_task(clean) < 2_000


def test_an_item_that_no_line_names_has_zero_totals(spark, table_dir):
    assert [tuple(r) for r in ol.item_order_totals(spark, table_dir, " No Such\tDish ").collect()] == [("no such\tdish", 0, 0, 0)]


def test_approx_distinct_choices_within_bound(spark, table_dir):
    exact = duckdb_frame(ol.APPROX_DISTINCT_CHOICES_EXACT_SQL, table_dir).iloc[0, 0]
    approx = ol.approx_distinct_choices(spark, table_dir).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact


def test_only_plain_decimals_are_prices(spark):
    texts = {"$12.40 ": "12.40", "$ 7": "7.00", "$1e3": None, "$1,204.50": None, "\t5": None, "n/a": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.p and str(r.p) for r in df.withColumn("p", parse_currency("t")).collect()} == texts


def test_equal_mean_prices_tie_in_any_row_order(spark):
    rows = [("b", p) for p in ("0.10", "0.20", "0.30")] + [("a", p) for p in ("0.30", "0.20", "0.10")]
    df = spark.createDataFrame(rows, "item string, p string").selectExpr("item", "cast(p as decimal(18,2)) p")
    assert [r.item for r in top_k_groups(df, "item", "p", "mean", 2).orderBy("rank").collect()] == ["a", "b"]


def test_repaired_lines_join_the_clean_table_once(spark, table_dir, tmp_path):
    out = str(tmp_path / "repair")
    report = ol.reprocess_quarantined_lines(spark, table_dir, out)
    assert_same(report, ol.REPROCESS_QUARANTINED_LINES_SQL, table_dir)

    def tables():
        clean = spark.read.schema(ol.CLEAN_SCHEMA).parquet(f"{out}/clean")
        return spark_rows(clean), spark_rows(spark.read.parquet(f"{out}/quarantine"))

    repaired = {r.line_no for r in report.where("repaired").collect()}
    clean, quarantine = tables()
    assert len(clean) + len(quarantine) == duckdb_frame("SELECT count(DISTINCT line_no) FROM order_lines", table_dir).iloc[0, 0]
    assert repaired <= {r[1] for r in clean}
    assert len(quarantine) == report.count() - len(repaired)
    ol.repair_quarantine(spark, out)
    assert tables() == (clean, quarantine)


def test_only_correctly_grouped_thousands_are_repaired(spark):
    texts = {"$1,204.50": "1204.50", "-1,000,000 ": "-1000000", "12,04": None, "1204,50": None, "1,2045": None, "12.40": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.p for r in df.withColumn("p", ungroup_thousands("t")).collect()} == texts


def test_clean_lines_are_shuffled_once(spark):
    # made-up lines: each comes four times, one without a readable price
    rows = [(k, 1, "Cola", None, "$2.50 " if k else "n/a", datetime(2020, 1, 1 + k), k) for k in range(5)] * 4
    raw = spark.createDataFrame(rows, ol.ORDER_LINES_SCHEMA).repartition(4)
    clean, bad = ol.clean_order_lines(raw)
    assert sorted(r.line_no for r in clean.collect()) == [1, 2, 3, 4] and [r.line_no for r in bad.collect()] == [0]
    plan = ol.clean_order_lines(spark.createDataFrame(rows, ol.ORDER_LINES_SCHEMA))[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning(ordered_at") == 1


def test_long_texts_are_shuffled_before_copies_collapse(spark, sf001):
    plan = ol.item_unit_prices(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "HashAggregate" not in plan.split("Exchange ")[1]
