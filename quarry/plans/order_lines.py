"""Restaurant order-line export: cleaning, headline figures, item rankings,
toppings, positions and basket checks.

The raw export repeats about one line in a hundred (same ``line_no``, identical
row), prices are text such as ``"$12.40 "``, and item names vary in case and
trailing blanks.  Every job here counts a repeated line once, reads prices
with ``parse_currency`` and, where item names are compared, folds them with
``normalize_label``.

Repeated lines are removed with ``distinct()`` over ``line_no`` plus the
columns a job needs: the copies are identical, so this equals de-duplication
by ``line_no``.  Lines are shuffled first, to parts of bounded size, so that a
task needs the same memory however large the table is (see ``distinct_lines``
and ``clean_order_lines``).  Jobs whose answer copies cannot change (minima,
maxima, distinct sets) skip that step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import normalize_label, parse_currency, ungroup_thousands
from quarry.operators import aggregates as agg
from quarry.operators import ordering
from quarry.operators.keyjoin import join_on_keys
from quarry.session import run_dir
from quarry.sources.tables import read_table

TABLE = "order_lines"

# Declared schema of the export (column order as stored).
ORDER_LINES_SCHEMA = (
    "order_id BIGINT, quantity BIGINT, item_name STRING, choice_description STRING, "
    "item_price STRING, ordered_at TIMESTAMP_NTZ, line_no BIGINT"
)
# The clean table as it is stored, partitioned by order date.
CLEAN_SCHEMA = (
    "order_id BIGINT, line_no BIGINT, quantity BIGINT, item_name STRING, choice_description STRING, "
    "price DECIMAL(18,2), unit_price DECIMAL(18,2), ordered_at TIMESTAMP_NTZ, order_date DATE"
)
QUARANTINE_SCHEMA = f"{ORDER_LINES_SCHEMA}, reason STRING"
# Lines that a task holds at once to find copies or add up orders.
LINES_PER_TASK = 500_000
EXPORT_COLUMNS = ["order_id", "quantity", "item_name", "choice_description", "item_price", "ordered_at", "line_no"]


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE, schema=ORDER_LINES_SCHEMA)


def line_parts(raw: DataFrame) -> int:
    """How many parts lines are dealt to, so that none outgrows a task.  Counting reads only file footers."""
    return max(raw.sparkSession.sparkContext.defaultParallelism, raw.count() // LINES_PER_TASK + 1)


def distinct_lines(raw: DataFrame, *cols: str, by: str = "line_no") -> DataFrame:
    """One row per ``line_no`` with the given columns (copies share every value).

    A task that reads a large piece of a file would hold all its lines to collapse
    copies.  Lines are dealt out first, by ``by``, to parts that don't grow with the table.
    """
    lines = raw.select("line_no", *[c for c in cols if c != "line_no"])
    return lines.repartition(line_parts(raw), by).distinct()


def priced(df: DataFrame) -> DataFrame:
    return df.withColumn("price", parse_currency("item_price"))


def _item(df: DataFrame) -> DataFrame:
    return df.withColumn("item_name", normalize_label("item_name"))


# --------------------------------------------------------------------------- ingest

INGEST_ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT *, TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2)) AS price FROM l)
SELECT order_id, line_no, quantity, trim(item_name, ' ') AS item_name, choice_description, price,
       CAST(round(CAST(price AS DECIMAL(38,10)) / CAST(quantity AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS unit_price,
       ordered_at
FROM p WHERE price IS NOT NULL
"""


def typed_lines(lines: DataFrame) -> DataFrame:
    """Lines with a readable ``price`` in the form of the clean table."""
    return lines.select(
        "order_id",
        "line_no",
        "quantity",
        normalize_label("item_name", "keep").alias("item_name"),
        "choice_description",
        "price",
        F.round(F.try_divide(F.col("price"), F.col("quantity")), 2).cast("decimal(18,2)").alias("unit_price"),
        "ordered_at",
    )


def clean_order_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (clean typed lines, quarantined lines with a reason).

    Both are de-duplicated by ``line_no``.  Clean lines are dealt to ranges of
    order time first: copies share it, so they meet there without another
    shuffle.  The line number splits a moment that holds very many lines.  A clean line has a readable price;
    the unit price is the line total divided by quantity, rounded half-up to
    cents.  A quarantined line keeps its raw columns and gets ``reason``
    ``price_missing`` (no price text) or ``price_unparseable``.
    """
    priced_lines = priced(raw.select(*EXPORT_COLUMNS)).where(F.col("price").isNotNull())
    clean = typed_lines(priced_lines.repartitionByRange(line_parts(raw), "ordered_at", "line_no").distinct())
    lines = priced(distinct_lines(raw, *EXPORT_COLUMNS))
    bad = lines.where(F.col("price").isNull()).select(
        *EXPORT_COLUMNS,
        F.when(F.col("item_price").isNull(), F.lit("price_missing")).otherwise(F.lit("price_unparseable")).alias("reason"),
    )
    return clean, bad


def ingest_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw export with its declared schema, write the clean table and the quarantine.

    Output folders: ``<out_dir>/clean`` (partitioned by order date, files
    ordered by order time) and ``<out_dir>/quarantine``.  Both are replaced
    as a whole, so running again on the same input leaves the same tables.
    Returns the clean table read back.
    """
    out_dir = out_dir or run_dir(spark, "ingest_order_lines")
    clean, bad = clean_order_lines(raw_lines(spark, data_dir))
    # clean lines lie in ranges of order time, which keeps each day in few files
    clean.withColumn("order_date", F.to_date("ordered_at")).write.mode("overwrite").partitionBy("order_date").parquet(
        f"{out_dir}/clean"
    )
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{out_dir}/clean").drop("order_date")


def reingest_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the same export twice into one folder, as after a failed run; the tables equal those of one run."""
    out_dir = out_dir or run_dir(spark, "reingest_order_lines")
    ingest_order_lines(spark, data_dir, out_dir)
    return ingest_order_lines(spark, data_dir, out_dir)


REPROCESS_QUARANTINED_LINES_SQL = r"""
WITH l AS (SELECT DISTINCT line_no, order_id, item_price, trim(item_price, '$ ') AS text FROM order_lines),
q AS (SELECT *, coalesce(regexp_full_match(text, '-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?'), false) AS repaired
      FROM l WHERE text IS NULL OR NOT regexp_full_match(text, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
SELECT line_no, order_id, item_price, repaired,
       CASE WHEN repaired THEN CAST(replace(text, ',', '') AS DECIMAL(18,2)) END AS price
FROM q
"""


def repair_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Move quarantined lines whose price has commas between its thousands to the clean table.

    ``out_dir`` holds the tables of ``ingest_order_lines``.  Lines that the
    clean table already has are not added again, so a second call changes
    nothing.  Returns what became of each line that was in quarantine.
    """
    held, clean, quarantine = run_dir(spark, "repair_quarantine"), f"{out_dir}/clean", f"{out_dir}/quarantine"
    spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).write.parquet(held)  # the folder is replaced below
    judged = spark.read.schema(QUARANTINE_SCHEMA).parquet(held).withColumn(
        "price", parse_currency(ungroup_thousands("item_price"))
    )
    repaired = F.col("price").isNotNull()
    added = typed_lines(judged.where(repaired)).withColumn("order_date", F.to_date("ordered_at"))
    present = spark.read.schema(CLEAN_SCHEMA).parquet(clean).select("order_date", "line_no")
    join_on_keys(added, present, ["order_date", "line_no"], "left_anti").write.mode("append").partitionBy(
        "order_date"
    ).parquet(clean)
    judged.where(~repaired).drop("price").write.mode("overwrite").parquet(quarantine)
    return judged.select("line_no", "order_id", "item_price", repaired.alias("repaired"), "price")


def reprocess_quarantined_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the export, then repair quarantined prices such as ``$1,204.50``.

    One row per line that ingestion quarantined.  Starts from the raw export,
    so running it again after a failure at any point gives the same tables.
    """
    out_dir = out_dir or run_dir(spark, "reprocess_quarantined_lines")
    ingest_order_lines(spark, data_dir, out_dir)
    return repair_quarantine(spark, out_dir)


# --------------------------------------------------------------------------- headline figures

ORDER_OVERVIEW_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT *, TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2)) AS price FROM l)
SELECT count(*)::BIGINT AS lines, 7 AS columns, sum(quantity)::BIGINT AS total_quantity,
       CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT order_id)::BIGINT AS orders,
       count(DISTINCT lower(trim(item_name, ' ')))::BIGINT AS distinct_items,
       (count(*) FILTER (WHERE price IS NULL))::BIGINT AS bad_prices
FROM p
"""


def order_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, columns, items ordered, revenue, orders, distinct items and unreadable prices, in one row."""
    raw = raw_lines(spark, data_dir)
    lines = _item(priced(distinct_lines(raw, "order_id", "quantity", "item_name", "item_price")))
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.lit(len(raw.columns)).cast("int").alias("columns"),
        F.sum("quantity").alias("total_quantity"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("item_name").alias("distinct_items"),
        F.count_if(F.col("price").isNull()).alias("bad_prices"),
    )


AVERAGE_REVENUE_PER_ORDER_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT order_id, coalesce(sum(TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2))), 0) AS rev
      FROM l GROUP BY order_id)
SELECT count(*)::BIGINT AS orders, CAST(sum(rev) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(rev) AS DOUBLE) / count(*) AS avg_revenue
FROM o
"""


def per_order_lines(raw: DataFrame, *cols: str) -> DataFrame:
    """Distinct lines with their order.

    The lines of an order meet in one task, so aggregates per order need no other shuffle.
    """
    return distinct_lines(raw, "order_id", *cols, by="order_id")


def average_revenue_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum line totals per order (unreadable prices add nothing), then average over orders."""
    lines = priced(per_order_lines(raw_lines(spark, data_dir), "item_price"))
    per_order = agg.mean_group_total(lines, "order_id", "price")
    return per_order.select(
        F.col("groups").alias("orders"),
        F.col("total").cast("decimal(38,2)").alias("total_revenue"),
        F.col("mean").cast("double").alias("avg_revenue"),
    )


ORDER_TOTALS_SCATTER_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT order_id,
       CAST(coalesce(sum(TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS total_price,
       sum(quantity)::BIGINT AS total_quantity, count(*)::BIGINT AS lines
FROM l GROUP BY order_id
"""


def order_totals_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: total price, total quantity and line count (the price-against-quantity scatter).

    Every numeric column is summed per order; a constant 1 per line sums to
    the line count.
    """
    lines = priced(per_order_lines(raw_lines(spark, data_dir), "quantity", "item_price")).select(
        "order_id", F.col("price").alias("total_price"), F.col("quantity").alias("total_quantity"),
        F.lit(1).cast("long").alias("lines"),
    )
    sums = agg.group_sum_numeric(lines, ["order_id"])
    return sums.select(
        "order_id",
        F.coalesce("total_price", F.lit(0)).cast("decimal(38,2)").alias("total_price"),
        "total_quantity",
        "lines",
    )


# --------------------------------------------------------------------------- item rankings

TOP_ITEMS_BY_QUANTITY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT lower(trim(item_name, ' ')) AS item_name, sum(quantity)::BIGINT AS total_quantity FROM l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, item_name) AS INT) AS rank, item_name, total_quantity
FROM t ORDER BY total_quantity DESC, item_name LIMIT 5
"""


def top_items_by_quantity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` items with the largest total quantity (ties by name), ranked 1..k."""
    lines = _item(distinct_lines(raw_lines(spark, data_dir), "item_name", "quantity"))
    top = ordering.top_k_groups(lines, "item_name", "quantity", "sum", k, metric="total_quantity")
    return top.select(F.col("rank").cast("int"), "item_name", "total_quantity")


TOP_ITEMS_BY_AVERAGE_PRICE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT lower(trim(item_name, ' ')) AS item_name,
             avg(TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2)))::DOUBLE AS avg_price
      FROM l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_price DESC, item_name) AS INT) AS rank, item_name, avg_price
FROM t WHERE avg_price IS NOT NULL ORDER BY avg_price DESC, item_name LIMIT 5
"""


def top_items_by_average_price(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` items with the highest mean line price; items without a readable price are left out."""
    lines = _item(priced(distinct_lines(raw_lines(spark, data_dir), "item_name", "item_price")))
    top = ordering.top_k_groups(lines, "item_name", "price", "mean", k, metric="avg_price")
    return top.select(F.col("rank").cast("int"), "item_name", "avg_price")


MOST_ORDERED_ITEM_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT lower(trim(item_name, ' ')) AS item_name, sum(quantity)::BIGINT AS total_quantity
FROM l GROUP BY 1 ORDER BY total_quantity DESC, item_name LIMIT 1
"""


def most_ordered_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item with the largest total quantity, and that quantity (ties to the smaller name)."""
    lines = _item(distinct_lines(raw_lines(spark, data_dir), "item_name", "quantity"))
    return agg.argmax_group(lines, "item_name", "quantity", out="total_quantity")


MOST_ORDERED_CHOICE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE choice_description IS NOT NULL)
SELECT choice_description, sum(quantity)::BIGINT AS total_quantity
FROM l GROUP BY 1 ORDER BY total_quantity DESC, choice_description LIMIT 1
"""


def most_ordered_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The choice description (whole text, as stored) with the largest total quantity."""
    raw = raw_lines(spark, data_dir).where(F.col("choice_description").isNotNull())
    lines = distinct_lines(raw, "choice_description", "quantity")
    return agg.argmax_group(lines, "choice_description", "quantity", out="total_quantity")


ITEM_QUANTITY_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT lower(trim(item_name, ' ')) AS item_name, sum(quantity)::BIGINT AS total_quantity,
       count(*)::BIGINT AS lines, (count(*) FILTER (WHERE quantity > 1))::BIGINT AS multi_unit_lines
FROM l GROUP BY 1
"""


def item_quantity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: total quantity, lines, and lines ordering more than one unit."""
    lines = _item(distinct_lines(raw_lines(spark, data_dir), "item_name", "quantity"))
    return lines.groupBy("item_name").agg(
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("quantity") > 1).alias("multi_unit_lines"),
    )


ITEM_ORDER_TOTALS_SQL = """
SELECT 'harvest chicken bowl' AS item_name, count(*)::BIGINT AS lines, coalesce(sum(quantity), 0)::BIGINT AS units,
       (count(*) FILTER (WHERE quantity > 1))::BIGINT AS multi_unit_lines
FROM (SELECT DISTINCT * FROM order_lines)
WHERE lower(regexp_replace(item_name, '^\\s+|\\s+$', '', 'g')) = 'harvest chicken bowl'
"""


def item_order_totals(spark: SparkSession, data_dir: str, item: str = "Harvest Chicken Bowl") -> DataFrame:
    """How often ``item`` was ordered: lines, units and lines of more than one unit; zeros when no line names it."""
    wanted = normalize_label(F.lit(item))
    lines = _item(distinct_lines(raw_lines(spark, data_dir), "item_name", "quantity"))
    return lines.where(F.col("item_name") == wanted).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        F.count_if(F.col("quantity") > 1).alias("multi_unit_lines"),
    ).select(wanted.alias("item_name"), "lines", "units", "multi_unit_lines")


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, lower(trim(item_name, ' ')) AS item FROM order_lines),
n AS (SELECT item, count(*) AS orders FROM b GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.item < y.item GROUP BY 1, 2)
SELECT item_a, item_b, p.orders::BIGINT AS orders, a.orders::BIGINT AS orders_a, c.orders::BIGINT AS orders_b,
       p.orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_lines) / (a.orders * c.orders) AS lift
FROM p JOIN n a ON a.item = item_a JOIN n c ON c.item = item_b
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items ordered together, and how much more often than chance would suggest (``lift``).

    Orders with the same basket are counted first, so that a common basket is
    paired up once.  A basket holds each menu item at most once.
    """
    held = _item(raw_lines(spark, data_dir).select("order_id", "item_name")).distinct()
    baskets = held.groupBy("order_id").agg(F.sort_array(F.collect_list("item_name")).alias("items"))
    counted = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
    total = counted.agg(F.sum("orders")).first()[0]
    firsts = counted.select("orders", "items", F.posexplode("items").alias("place", "item_a"))
    later = F.slice("items", F.col("place") + 2, F.size("items"))
    pairs = firsts.select("orders", "item_a", F.explode(later).alias("item_b"))
    pairs = pairs.groupBy("item_a", "item_b").agg(F.sum("orders").alias("orders"))
    single = firsts.groupBy("item_a").agg(F.sum("orders").alias("orders_a"))
    both = pairs.join(single, "item_a").join(single.toDF("item_b", "orders_b"), "item_b")
    lift = F.col("orders").cast("double") * F.lit(total) / (F.col("orders_a") * F.col("orders_b"))
    return both.select("item_a", "item_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


PRICE_MEANING_CHECK_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT lower(trim(item_name, ' ')) AS item_name, quantity,
             TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2)) AS price FROM l)
SELECT item_name, count(*)::BIGINT AS lines, sum(price)::DECIMAL(38,2) AS revenue_as_total,
       sum(price * quantity)::DECIMAL(38,2) AS revenue_as_unit,
       avg(price::DOUBLE) FILTER (WHERE quantity = 1) AS single_mean,
       avg(price::DOUBLE / quantity) FILTER (WHERE quantity > 1) AS multi_mean
FROM p WHERE price IS NOT NULL GROUP BY 1
"""


def price_meaning_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per item if prices are line totals and if they are unit prices.

    ``single_mean`` is the mean price of lines of one unit, ``multi_mean`` that
    of price / quantity on the other lines; they are about equal when prices
    are line totals.
    """
    lines = _item(priced(distinct_lines(raw_lines(spark, data_dir), "item_name", "quantity", "item_price")))
    price, quantity = F.col("price").cast("double"), F.col("quantity")
    return lines.where(F.col("price").isNotNull()).groupBy("item_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").cast("decimal(38,2)").alias("revenue_as_total"),
        F.sum(F.col("price") * quantity).cast("decimal(38,2)").alias("revenue_as_unit"),
        F.avg(F.when(quantity == 1, price)).alias("single_mean"),
        F.avg(F.when(quantity > 1, price / quantity)).alias("multi_mean"),
    )


ITEM_LINE_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT lower(trim(item_name, ' ')) AS item_name, count(*)::BIGINT AS count FROM l GROUP BY 1)
SELECT item_name, count, CAST(row_number() OVER (ORDER BY count DESC, item_name) AS INT) AS rank FROM c
"""


def item_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per item, most frequent first, with its rank.

    Ranks are positions in a range-partitioned sort, so that no task gets all items.
    """
    lines = _item(distinct_lines(raw_lines(spark, data_dir), "item_name"))
    counts = agg.value_counts(lines, "item_name")
    ranked = ordering.with_row_index(counts, [F.col("count").desc(), F.col("item_name").asc()], name="rank", start=1)
    return ranked.select("item_name", "count", F.col("rank").cast("int").alias("rank"))


DISTINCT_MENU_COMBINATIONS_SQL = """
SELECT DISTINCT item_name, choice_description FROM order_lines
"""


def distinct_menu_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (item name, choice description) pairs as stored; NULL descriptions form one pair."""
    return agg.distinct_rows(raw_lines(spark, data_dir), ["item_name", "choice_description"])


# --------------------------------------------------------------------------- prices

EXPENSIVE_UNIQUE_ITEMS_SQL = """
WITH f AS (
    SELECT *, row_number() OVER (PARTITION BY item_name, choice_description ORDER BY line_no) AS rn
    FROM order_lines
)
SELECT count(*)::BIGINT AS combinations FROM f
WHERE rn = 1 AND TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2)) / quantity > 10
"""


def expensive_unique_items(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    """Count (item, choice) combinations whose first line's unit price exceeds ``limit``.

    The first line of a combination is its smallest ``line_no``.  ``min_by``
    reads that line's price and quantity in a partial aggregate, so a popular
    combination never gathers in one task; copies of a line cannot change a
    minimum, so no de-duplication pass is needed.
    """
    raw = priced(raw_lines(spark, data_dir))
    firsts = raw.groupBy("item_name", "choice_description").agg(
        F.min_by("price", "line_no").alias("price"), F.min_by("quantity", "line_no").alias("quantity")
    )
    unit = F.try_divide(F.col("price"), F.col("quantity"))
    return firsts.agg(F.count_if(F.coalesce(unit > F.lit(limit), F.lit(False))).alias("combinations"))


ITEM_UNIT_PRICES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT line_no, item_name, choice_description,
       CAST(TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2)) AS DOUBLE) / quantity AS unit_price
FROM l
"""


def item_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line as item name, choice description and unit price (line total / quantity)."""
    lines = priced(distinct_lines(raw_lines(spark, data_dir), "item_name", "choice_description", "quantity", "item_price"))
    return lines.select(
        "line_no", "item_name", "choice_description",
        F.try_divide(F.col("price").cast("double"), F.col("quantity")).alias("unit_price"),
    )


QUANTITY_AT_MAX_PRICE_SQL = """
WITH p AS (SELECT line_no, TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2)) AS price, quantity FROM order_lines)
SELECT line_no, price, quantity FROM p WHERE price IS NOT NULL ORDER BY price DESC, line_no LIMIT 1
"""


def quantity_at_max_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line number, price and quantity of the line with the highest price (ties to the smaller line)."""
    raw = priced(raw_lines(spark, data_dir)).select("line_no", "price", "quantity")
    return ordering.row_at_max(raw, "price", ["line_no"])


# --------------------------------------------------------------------------- toppings

TOPPING_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE choice_description IS NOT NULL),
t AS (SELECT trim(unnest(string_split(choice_description, ',')), ' ''[]') AS token FROM l)
SELECT token, count(*)::BIGINT AS count FROM t GROUP BY token
"""


def topping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each single choice appears once the bracketed list text is flattened."""
    lines = distinct_lines(raw_lines(spark, data_dir), "choice_description")
    return agg.token_counts(lines, "choice_description")


MOST_COMMON_TOPPING_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE choice_description IS NOT NULL),
t AS (SELECT trim(unnest(string_split(choice_description, ',')), ' ''[]') AS token FROM l)
SELECT token, count(*)::BIGINT AS count FROM t WHERE token <> '' GROUP BY token
ORDER BY count DESC, token LIMIT 1
"""


def most_common_topping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent non-empty single choice (ties to the smaller token)."""
    lines = distinct_lines(raw_lines(spark, data_dir), "choice_description")
    counts = agg.token_counts(lines, "choice_description", keep_empty=False)
    return counts.orderBy(F.col("count").desc(), F.col("token").asc()).limit(1)


APPROX_DISTINCT_CHOICES_EXACT_SQL = """
SELECT count(DISTINCT choice_description)::BIGINT AS approx_distinct FROM order_lines
"""


def approx_distinct_choices(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null choice descriptions (relative std. dev. ``rsd``)."""
    raw = raw_lines(spark, data_dir)
    return agg.approx_count_unique(raw, "choice_description", rsd, out="approx_distinct")


# --------------------------------------------------------------------------- profile and positions

ORDER_LINES_PROFILE_SQL = """
WITH c AS (
    SELECT count(*) AS n, count(order_id) AS c1, count(quantity) AS c2, count(item_name) AS c3,
           count(choice_description) AS c4, count(item_price) AS c5, count(ordered_at) AS c6, count(line_no) AS c7
    FROM order_lines
)
SELECT 'order_id' AS "column", 1 AS position, 'bigint' AS type, c1::BIGINT AS non_null, n::BIGINT AS rows, 7 AS columns FROM c
UNION ALL SELECT 'quantity', 2, 'bigint', c2, n, 7 FROM c
UNION ALL SELECT 'item_name', 3, 'string', c3, n, 7 FROM c
UNION ALL SELECT 'choice_description', 4, 'string', c4, n, 7 FROM c
UNION ALL SELECT 'item_price', 5, 'string', c5, n, 7 FROM c
UNION ALL SELECT 'ordered_at', 6, 'timestamp', c6, n, 7 FROM c
UNION ALL SELECT 'line_no', 7, 'bigint', c7, n, 7 FROM c
"""


def order_lines_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, position, type and non-null count of every column, over all stored rows."""
    prof = agg.profile(read_table(spark, data_dir, TABLE))
    return prof.select(
        "column", F.col("position").cast("int"), "type", "non_null", "rows", F.col("columns").cast("int")
    )


ORDER_LINES_HEAD_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INT) AS pos, order_id, quantity, item_name,
       choice_description, item_price, ordered_at, line_no
FROM l ORDER BY line_no LIMIT 10
"""


def order_lines_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct lines in export (``line_no``) order, numbered from 1."""
    top = ordering.first_n_distinct(raw_lines(spark, data_dir), "line_no", n, ascending=True)
    return top.select(F.col("pos").cast("int"), *EXPORT_COLUMNS)


ORDER_LINES_TAIL_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines ORDER BY line_no DESC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INT) AS pos, order_id, quantity, item_name,
       choice_description, item_price, ordered_at, line_no
FROM l
"""


def order_lines_tail(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The last ``n`` distinct lines, numbered 1..n in forward export order."""
    top = ordering.first_n_distinct(raw_lines(spark, data_dir), "line_no", n, ascending=False)
    return top.select(F.col("pos").cast("int"), *EXPORT_COLUMNS)


ORDER_LINES_ROW_INDEX_SQL = """
SELECT line_no, (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS row_index
FROM (SELECT DISTINCT line_no FROM order_lines)
"""


def order_lines_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based position of every distinct line in export order."""
    lines = raw_lines(spark, data_dir).select("line_no").distinct()
    return ordering.with_row_index(lines, ["line_no"], name="row_index").select("line_no", "row_index")


ORDER_LINES_SORTED_BY_ITEM_SQL = """
SELECT row_number() OVER (ORDER BY item_name, line_no)::BIGINT AS pos, line_no, item_name
FROM (SELECT DISTINCT line_no, item_name FROM order_lines)
"""


def order_lines_sorted_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines sorted by item name as stored (binary order), then line; 1-based position.

    The position comes from range buckets over (item_name, line_no), so the
    most popular item is split across tasks like any other range.
    """
    lines = distinct_lines(raw_lines(spark, data_dir), "item_name")
    indexed = ordering.with_row_index(lines, ["item_name", "line_no"], name="pos", start=1)
    return indexed.select("pos", "line_no", "item_name")


# --------------------------------------------------------------------------- basket checks

REPEATED_ITEMS_IN_ORDER_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT order_id, count(*) > count(DISTINCT lower(trim(item_name, ' '))) AS has_repeat,
       count(*)::BIGINT AS lines, count(DISTINCT lower(trim(item_name, ' ')))::BIGINT AS distinct_items
FROM l GROUP BY order_id
"""


def repeated_items_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: does an item name occur on two or more of its lines?"""
    lines = _item(per_order_lines(raw_lines(spark, data_dir), "item_name"))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("item_name").alias("distinct_items")
    )
    return per_order.select(
        "order_id", (F.col("lines") > F.col("distinct_items")).alias("has_repeat"), "lines", "distinct_items"
    )


IDENTICAL_BASKETS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
b AS (SELECT order_id, list_sort(list(lower(trim(item_name, ' ')))) AS basket FROM l GROUP BY order_id)
SELECT order_id, min(order_id) OVER (PARTITION BY basket) AS group_id,
       count(*) OVER (PARTITION BY basket)::BIGINT AS group_size, len(basket)::BIGINT AS basket_lines
FROM b
"""


def identical_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders whose baskets (multisets of item names) are equal; the group is named by its smallest order."""
    from quarry.operators.sequences import group_by_multiset

    lines = _item(per_order_lines(raw_lines(spark, data_dir), "item_name"))
    return group_by_multiset(lines, "order_id", "item_name").select(
        "order_id", "group_id", "group_size", F.col("items").alias("basket_lines")
    )


# --------------------------------------------------------------------------- price and day summaries

PRICE_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2)) AS price FROM l)
SELECT count(price)::BIGINT AS priced_lines, CAST(coalesce(sum(price), 0) AS DECIMAL(38,2)) AS total,
       min(price) AS min_price, max(price) AS max_price, avg(CAST(price AS DOUBLE)) AS mean_price,
       stddev_samp(CAST(price AS DOUBLE)) AS std_price
FROM p
"""


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-export statistics of readable line prices: count, total, minimum, maximum, mean and sample std."""
    lines = priced(distinct_lines(raw_lines(spark, data_dir), "item_price")).withColumn(
        "price_d", F.col("price").cast("double")
    )
    totals = agg.aggregate(
        lines,
        {"priced_lines": ("count", "price"), "total": ("sum", "price"), "min_price": ("min", "price"),
         "max_price": ("max", "price"), "mean_price": ("mean", "price_d"), "std_price": ("std", "price_d")},
    )
    return totals.select(
        "priced_lines", F.coalesce("total", F.lit(0)).cast("decimal(38,2)").alias("total"),
        "min_price", "max_price", "mean_price", "std_price",
    )


MULTI_UNIT_LINE_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(coalesce(sum(TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2))) FILTER (WHERE quantity > 1), 0) AS DECIMAL(38,2))
           AS total,
       (count(*) FILTER (WHERE quantity > 1))::BIGINT AS lines
FROM l
"""


def multi_unit_line_totals(spark: SparkSession, data_dir: str, min_units: int = 2) -> DataFrame:
    """Revenue and number of lines that order at least ``min_units`` units (0, not NULL, when none)."""
    lines = priced(distinct_lines(raw_lines(spark, data_dir), "quantity", "item_price"))
    totals = agg.conditional_totals(lines, F.col("quantity") >= min_units, "price")
    return totals.select(F.col("total").cast("decimal(38,2)").alias("total"), F.col("rows").alias("lines"))


DAILY_ORDER_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(ordered_at AS DATE) AS day, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS lines,
       sum(quantity)::BIGINT AS quantity,
       CAST(coalesce(sum(TRY_CAST(trim(item_price, '$ ') AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS revenue
FROM l GROUP BY 1
"""


def daily_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day of order time: orders, lines, units and revenue (late-arriving lines count on their order day)."""
    lines = priced(distinct_lines(raw_lines(spark, data_dir), "order_id", "quantity", "item_price", "ordered_at"))
    daily = agg.group_aggregate(
        lines.withColumn("day", F.to_date("ordered_at")),
        ["day"],
        {"orders": ("nunique", "order_id"), "lines": ("count", "line_no"), "quantity": ("sum", "quantity"),
         "revenue": ("sum", "price")},
    )
    return daily.select(
        "day", "orders", "lines", "quantity", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )
