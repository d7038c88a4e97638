"""Given-name birth counts: per-name totals, their distribution, and headline facts.

A per-name total sums births over every year, sex and state of that name
(compared as stored).  Exact quartiles read order statistics of the totals
(``exact_quantiles``); the approximate jobs use sketches for when names are
too many to sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import aggregates as agg
from quarry.operators.columns import drop_columns, rows_at_statistic
from quarry.operators.keyjoin import join_on_keys
from quarry.operators.ordering import with_row_index
from quarry.session import run_dir
from quarry.sources.tables import read_table, replace_parts

TABLE = "name_counts"


def name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def per_name_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("name").agg(F.sum("births").alias("births"), F.count(F.lit(1)).alias("rows"))


NAME_TOTALS_SQL = """
SELECT name, sum(births)::BIGINT AS births, count(*)::BIGINT AS rows FROM name_counts GROUP BY name
"""


def name_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write total births and row count per name to ``<out_dir>/name_totals`` and return it."""
    out_dir = out_dir or run_dir(spark, "name_totals")
    path = f"{out_dir}/name_totals"
    per_name_totals(name_counts(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


NAMES_AT_MEDIAN_SQL = """
WITH t AS (SELECT name, sum(births)::BIGINT AS births FROM name_counts GROUP BY name)
SELECT name, births FROM t WHERE births = (SELECT quantile_cont(births, 0.5) FROM t)
"""


def names_at_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose total equals the exact (interpolated) median of the totals; may be empty."""
    totals = per_name_totals(name_counts(spark, data_dir)).select("name", "births")
    return rows_at_statistic(totals, "births", "median", tiebreak=["name"])


NAME_TOTAL_DESCRIBE_SQL = """
WITH t AS (SELECT name, sum(births)::BIGINT AS births FROM name_counts GROUP BY name)
SELECT count(*)::BIGINT AS count, avg(births)::DOUBLE AS mean, stddev_samp(births)::DOUBLE AS std,
       min(births)::BIGINT AS min, quantile_cont(births, 0.25)::DOUBLE AS q25,
       quantile_cont(births, 0.5)::DOUBLE AS median, quantile_cont(births, 0.75)::DOUBLE AS q75,
       max(births)::BIGINT AS max
FROM t
"""


def name_total_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of the per-name totals."""
    totals = per_name_totals(name_counts(spark, data_dir))
    return agg.describe(totals, "births", tiebreak=["name"])


APPROX_DISTINCT_NAMES_EXACT_SQL = "SELECT count(DISTINCT name)::BIGINT AS approx_names FROM name_counts"


def approx_distinct_names(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct names."""
    return agg.approx_count_unique(name_counts(spark, data_dir), "name", rsd, out="approx_names")


def approx_name_total_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of the per-name totals from a quantile sketch; each is an actual total whose
    rank is within ``n / accuracy`` of the exact rank."""
    totals = per_name_totals(name_counts(spark, data_dir))
    q = agg.approx_quantiles(totals, "births", [0.25, 0.5, 0.75], ["q25", "median", "q75"], accuracy)
    return q.select(*[F.col(c).cast("long").alias(c) for c in ("q25", "median", "q75")])


BUSIEST_YEAR_SQL = """
SELECT year, sum(births)::BIGINT AS births FROM name_counts GROUP BY year ORDER BY births DESC, year LIMIT 1
"""


def busiest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year with the most births (ties to the earlier year) and that total."""
    return agg.argmax_group(name_counts(spark, data_dir), "year", "births", out="births")


MOST_COMMON_GENDER_SQL = """
SELECT gender, count(*)::BIGINT AS rows FROM name_counts WHERE gender IS NOT NULL
GROUP BY gender ORDER BY rows DESC, gender LIMIT 1
"""


def most_common_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender value on the most rows (not weighted by births)."""
    return agg.most_frequent(name_counts(spark, data_dir), "gender", out="rows")


DISTINCT_NAME_COUNT_SQL = "SELECT count(DISTINCT name)::BIGINT AS names FROM name_counts"


def distinct_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct names, case-sensitive."""
    return agg.count_unique(name_counts(spark, data_dir), "name", out="names")


MOST_GIVEN_NAME_SQL = """
SELECT name, sum(births)::BIGINT AS births FROM name_counts GROUP BY name ORDER BY births DESC, name LIMIT 1
"""


def most_given_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name with the largest total births (ties to the smaller name) and that total."""
    return agg.argmax_group(name_counts(spark, data_dir), "name", "births", out="births")


RAREST_NAMES_SQL = """
WITH t AS (SELECT name, sum(births)::BIGINT AS births FROM name_counts GROUP BY name)
SELECT min(births)::BIGINT AS min_births, (count(*) FILTER (WHERE births = (SELECT min(births) FROM t)))::BIGINT AS names
FROM t
"""


def rarest_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest per-name total and how many names share it."""
    totals = per_name_totals(name_counts(spark, data_dir))
    per_total = totals.groupBy("births").agg(F.count(F.lit(1)).alias("names"))
    return per_total.orderBy("births").limit(1).select(F.col("births").alias("min_births"), "names")


YEARLY_NAME_RANKING_SQL = """
WITH t AS (SELECT year, gender, name, sum(births)::BIGINT AS births FROM name_counts GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY year, gender ORDER BY births DESC) AS rank,
             births::DOUBLE / nullif(sum(births) OVER (PARTITION BY year, gender), 0) AS share FROM t)
SELECT r.year, r.gender, r.name, r.births, r.rank, r.share, b.rank AS previous_rank, b.rank - r.rank AS moved
FROM r LEFT JOIN r b ON b.year = r.year - 1 AND b.gender = r.gender AND b.name = r.name
"""


def yearly_name_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each name by births within its year and gender, and how far it rose since the year before.

    Equal births share a rank.  Ranks come from positions over range buckets,
    so a year with very many names is spread over tasks.
    """
    group = ["year", "gender"]
    births = name_counts(spark, data_dir).groupBy(*group, "name").agg(F.sum("births").alias("births"))
    placed = with_row_index(births, [F.col("births").desc(), "name"], name="_place", partition_by=group, start=1)
    ranks = placed.groupBy(*group, "births").agg(F.min("_place").alias("rank"))
    totals = placed.groupBy(*group).agg(F.sum("births").alias("_all"))
    ranked = join_on_keys(join_on_keys(placed, ranks, [*group, "births"]), totals, group)
    earlier = ranked.select((F.col("year") + 1).alias("year"), "gender", "name", F.col("rank").alias("previous_rank"))
    return join_on_keys(ranked, earlier, [*group, "name"], "left").select(
        *group, "name", "births", "rank", F.try_divide(F.col("births").cast("double"), F.col("_all")).alias("share"),
        "previous_rank", (F.col("previous_rank") - F.col("rank")).alias("moved"),
    )


PUBLISH_NAME_COUNTS_SQL = "SELECT name, year, gender, state, births FROM name_counts"
PUBLISHED_SCHEMA = "name STRING, gender STRING, state STRING, births BIGINT, year BIGINT"


def publish_counts(counts: DataFrame, table: str) -> None:
    """Add ``counts`` to the published table without the export's index columns; a year that it holds replaces that year."""
    replace_parts(drop_columns(counts, ["row_no", "id"]), table, "year")


def publish_name_counts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Publish the name counts by year and read them back; a second run or a new delivery of a year doubles nothing."""
    table = table or f"{run_dir(spark, 'publish_name_counts')}/name_counts"
    publish_counts(name_counts(spark, data_dir), table)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(table).select("name", "year", "gender", "state", "births")
