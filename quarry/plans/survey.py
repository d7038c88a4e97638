"""Survey panel members: age and gender statistics per occupation, and a
lossless pipe-separated export.

Occupations are compared trimmed and lower-cased, genders trimmed and
upper-cased, so ``" F"`` and ``"f"`` both count as ``F``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import map_values, normalize_label
from quarry.operators import aggregates as agg
from quarry.operators.ordering import with_row_index
from quarry.operators.windows import share_within_group
from quarry.session import run_dir
from quarry.sources.delimited import has_line_breaks, read_delimited, write_delimited
from quarry.sources.tables import read_table

TABLE = "survey_users"
SURVEY_USERS_SCHEMA = "user_id BIGINT, age BIGINT, gender STRING, occupation STRING, zip_code STRING"


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, TABLE)
    return raw.withColumns(
        {"occupation": normalize_label("occupation", "lower"), "gender": normalize_label("gender", "upper")}
    )


OCCUPATION_AGE_STATS_SQL = """
SELECT lower(trim(occupation, ' ')) AS occupation, count(*)::BIGINT AS users, avg(age)::DOUBLE AS mean_age,
       min(age)::BIGINT AS min_age, max(age)::BIGINT AS max_age
FROM survey_users GROUP BY 1
"""


def occupation_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and mean, minimum and maximum age per occupation."""
    return panel(spark, data_dir).groupBy("occupation").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("age").alias("mean_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


OCCUPATION_MALE_RATIO_SQL = """
WITH u AS (SELECT lower(trim(occupation, ' ')) AS occupation, upper(trim(gender, ' ')) AS gender FROM survey_users),
r AS (SELECT occupation, avg(CASE gender WHEN 'M' THEN 1 WHEN 'F' THEN 0 END)::DOUBLE AS male_ratio FROM u GROUP BY 1)
SELECT occupation, male_ratio,
       CAST(row_number() OVER (ORDER BY male_ratio DESC NULLS LAST, occupation) AS INT) AS rank
FROM r
"""

# Gender recode for the male share: M counts 1, F counts 0, anything else is left out.
MALE_INDICATOR = {"M": 1, "F": 0}


def occupation_male_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of male members per occupation (among M and F), highest first, with its rank.

    Ranks are positions in a range-partitioned sort, so that no task gets all occupations.
    """
    ratios = agg.indicator_ratio(
        panel(spark, data_dir), ["occupation"], map_values("gender", MALE_INDICATOR), out="male_ratio"
    )
    ranked = with_row_index(ratios, [F.col("male_ratio").desc_nulls_last(), F.col("occupation").asc()], name="rank", start=1)
    return ranked.select("occupation", "male_ratio", F.col("rank").cast("int").alias("rank"))


OCCUPATION_GENDER_MEAN_AGE_SQL = """
WITH u AS (SELECT lower(trim(occupation, ' ')) AS occupation, upper(trim(gender, ' ')) AS gender, age FROM survey_users)
SELECT occupation, gender, avg(age)::DOUBLE AS mean_age, count(*)::BIGINT AS users
FROM u WHERE gender IS NOT NULL GROUP BY 1, 2
"""


def occupation_gender_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age and members per (occupation, gender); members without a gender are left out."""
    users = panel(spark, data_dir).where(F.col("gender").isNotNull())
    return users.groupBy("occupation", "gender").agg(F.avg("age").alias("mean_age"), F.count(F.lit(1)).alias("users"))


OCCUPATION_GENDER_SHARE_SQL = """
WITH u AS (SELECT lower(trim(occupation, ' ')) AS occupation, upper(trim(gender, ' ')) AS gender FROM survey_users
           WHERE gender IS NOT NULL),
c AS (SELECT occupation, gender, count(*) AS n FROM u GROUP BY 1, 2)
SELECT occupation, gender, n::DOUBLE / sum(n) OVER (PARTITION BY occupation) AS share FROM c
"""


def occupation_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of each gender within each occupation (members with a gender only)."""
    users = panel(spark, data_dir).where(F.col("gender").isNotNull())
    return share_within_group(users, ["occupation"], "gender")


READ_PIPE_DELIMITED_USERS_SQL = "SELECT user_id, age, gender, occupation, zip_code FROM survey_users"


def read_pipe_delimited_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export panel members as pipe-separated text with a header, then read them back
    with the declared schema; the rows read back equal the table exactly."""
    out_dir = out_dir or run_dir(spark, "read_pipe_delimited_users")
    path = f"{out_dir}/survey_users_psv"
    users = read_table(spark, data_dir, TABLE, schema=SURVEY_USERS_SCHEMA)
    write_delimited(users, path, sep="|")
    return read_delimited(spark, path, sep="|", schema=SURVEY_USERS_SCHEMA, line_breaks=has_line_breaks(users))
