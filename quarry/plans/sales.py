"""Sales reports over the order-line export: subtotals, kitchen load, frequent combinations, typical prices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import normalize_label, parse_currency
from quarry.operators.aggregates import subtotals, sum_product
from quarry.operators.columns import derive_columns, filter_rows
from quarry.operators.custom import Aggregate, aggregate_by
from quarry.operators.ordering import sort_rows
from quarry.operators.sketches import frequent_values
from quarry.operators.temporal import interval_totals
from quarry.plans.order_lines import distinct_lines, raw_lines

_LINES_SQL = """
l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT *, lower(trim(item_name, ' ')) AS item, TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2)) AS price FROM l)
"""

REVENUE_SUBTOTALS_SQL = f"""
WITH {_LINES_SQL},
m AS (SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, item AS item_name, choice_description, price, quantity FROM p)
SELECT month, item_name, choice_description, grouping(month) = 1 AS all_months, grouping(item_name) = 1 AS all_items,
       grouping(choice_description) = 1 AS all_choices, CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS revenue,
       sum(quantity)::BIGINT AS quantity, count(*)::BIGINT AS lines
FROM m GROUP BY CUBE (month, item_name, choice_description)
"""


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and lines by month, item and choice, with every subtotal up to the grand total.

    ``all_months``, ``all_items`` and ``all_choices`` tell totals from lines that have no choice.
    """
    lines = distinct_lines(raw_lines(spark, data_dir), "item_name", "choice_description", "item_price", "quantity", "ordered_at")
    facts = lines.select(
        F.trunc("ordered_at", "month").alias("month"), normalize_label("item_name").alias("item_name"), "choice_description",
        parse_currency("item_price").alias("revenue"), "quantity", F.lit(1).alias("lines"),
    )
    flags = {"month": "all_months", "item_name": "all_items", "choice_description": "all_choices"}
    return subtotals(facts, flags, ["revenue", "quantity", "lines"]).select(
        *flags, *flags.values(), F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"), "quantity", "lines"
    )


KITCHEN_LOAD_AT_ORDER_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT order_id, min(ordered_at) AS t, sum(quantity) AS units FROM l GROUP BY order_id)
SELECT a.order_id, a.t AS ordered_at, count(b.order_id)::BIGINT AS orders_before, coalesce(sum(b.units), 0)::BIGINT AS units_before
FROM o a LEFT JOIN o b ON b.t >= a.t - INTERVAL 10 MINUTES AND b.t < a.t GROUP BY a.order_id, a.t
"""


def kitchen_load_at_order(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """For each order, the other orders and their units in the ``minutes`` before it."""
    lines = distinct_lines(raw_lines(spark, data_dir), "order_id", "quantity", "ordered_at")
    orders = lines.groupBy("order_id").agg(F.min("ordered_at").alias("ordered_at"), F.sum("quantity").alias("units"))
    placed = orders.select(F.col("ordered_at").alias("placed_at"), F.lit(1).alias("orders_before"), F.col("units").alias("units_before"))
    start = F.col("ordered_at") - F.make_dt_interval(mins=F.lit(minutes))
    return interval_totals(
        orders.select("order_id", "ordered_at"), placed, start, F.col("ordered_at"), "placed_at", ["orders_before", "units_before"]
    )


def frequent_menu_combinations(spark: SparkSession, data_dir: str, share: float = 1 / 1_000) -> DataFrame:
    """Combinations of item and choice that make up at least ``share`` of all stored lines, most frequent first.

    Counts come from summaries of limited size: they may be too high by a
    four-thousandth of all lines, and so may a combination just below ``share``.
    """
    lines = raw_lines(spark, data_dir).select(normalize_label("item_name").alias("item_name"), "choice_description")
    pairs = lines.select(F.to_json(F.struct("item_name", "choice_description")).alias("pair"))
    found = frequent_values(pairs, "pair", share, lines.count())
    pair = F.from_json("value", lines.schema)
    combinations = found.select(
        pair["item_name"].alias("item_name"), pair["choice_description"].alias("choice_description"), F.col("approx_rows").alias("approx_lines")
    )
    return sort_rows(combinations, ["approx_lines", "item_name", "choice_description"], [False, True, True])


CUSTOM_AGGREGATE_PER_ITEM_SQL = f"""
WITH {_LINES_SQL}
SELECT item AS item_name, count(*)::BIGINT AS lines, exp(avg(ln(CAST(price AS DOUBLE)))) AS typical_price
FROM p WHERE price > 0 GROUP BY item
"""

#: Logarithms are added up as whole parts of 2**-40, so that a sum doesn't depend on the order of its values.
_LOG_UNIT = 1 << 40

GEOMETRIC_MEAN = Aggregate(
    empty=lambda: (0, 0),
    add=lambda state, x: (state[0] + 1, state[1] + round(math.log(x) * _LOG_UNIT)),
    join=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    result=lambda state: {"lines": state[0], "typical_price": math.exp(state[1] / _LOG_UNIT / state[0])},
)


def custom_aggregate_per_item(spark: SparkSession, data_dir: str, how: Aggregate = GEOMETRIC_MEAN) -> DataFrame:
    """The typical price of each item: the geometric mean of its line prices, by an aggregate defined in Python.

    ``how`` may be any other aggregate whose result has ``lines`` and ``typical_price``.
    """
    lines = distinct_lines(raw_lines(spark, data_dir), "item_name", "item_price")
    prices = lines.select(normalize_label("item_name").alias("item_name"), parse_currency("item_price").cast("double").alias("price"))
    found = aggregate_by(filter_rows(prices, F.col("price") > 0), "item_name", "price", how, "struct<lines: bigint, typical_price: double>")
    return found.select("item_name", "result.lines", "result.typical_price")


UNIT_PRICE_REVENUE_SQL = f"""
WITH {_LINES_SQL}
SELECT CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(38,2)) AS revenue FROM p
"""


def unit_price_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the export would be worth if its prices were per unit: the sum of price times quantity."""
    lines = distinct_lines(raw_lines(spark, data_dir), "item_price", "quantity")
    total = sum_product(derive_columns(lines, {"price": parse_currency("item_price")}), "price", "quantity")
    return total.select(F.col("total").cast("decimal(38,2)").alias("revenue"))
