"""School records: feature preparation, grade ranks, seat swaps, and pairing
with panel members by position.  Repeated records (same ``student_id``) are
exact copies and count once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.functions import capitalize_first, threshold_flag
from quarry.operators.columns import scale_columns, slice_columns
from quarry.operators.joins import concat_columns, swap_adjacent
from quarry.operators.udfs import apply_scalar
from quarry.operators.windows import dense_rank
from quarry.session import run_dir
from quarry.sources.tables import read_table

TABLE = "students"


def students(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct student records, optionally projected first (``student_id`` is always kept).

    Records sharing a ``student_id`` are copies, so de-duplicating the
    projection equals de-duplicating whole rows and lets the scan read less.
    """
    raw = read_table(spark, data_dir, TABLE)
    if columns:
        raw = raw.select("student_id", *[c for c in columns if c != "student_id"])
    return raw.distinct()


STUDENT_FEATURE_PREP_SQL = """
SELECT DISTINCT student_id, school, sex, age * 10 AS age, address, famsize, pstatus, medu * 10 AS medu,
       fedu * 10 AS fedu, upper(substr(mjob, 1, 1)) || lower(substr(mjob, 2)) AS mjob,
       upper(substr(fjob, 1, 1)) || lower(substr(fjob, 2)) AS fjob, reason, guardian,
       coalesce(age > 17, false) AS legal_drinker
FROM students
"""


def prepare_students(df: DataFrame, first: str = "school", last: str = "guardian") -> DataFrame:
    """Keep ``student_id`` and the columns ``first`` through ``last``; capitalize the
    parents' jobs; flag ages above 17; multiply the integer columns of the slice by 10."""
    sliced = df.select("student_id", *slice_columns(df, first, last).columns)
    prepared = sliced.withColumns(
        {"mjob": capitalize_first("mjob"), "fjob": capitalize_first("fjob")}
    ).withColumn("legal_drinker", threshold_flag("age", 17))
    return scale_columns(prepared, 10, exclude=["student_id"])


def student_feature_prep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the prepared student table to ``<out_dir>/students_prepared`` and return it."""
    out_dir = out_dir or run_dir(spark, "student_feature_prep")
    path = f"{out_dir}/students_prepared"
    prepare_students(students(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


RANK_STUDENT_SCORES_SQL = """
SELECT student_id, g3, dense_rank() OVER (ORDER BY g3 DESC)::BIGINT AS rank
FROM (SELECT DISTINCT student_id, g3 FROM students) WHERE g3 IS NOT NULL
"""


def rank_student_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of final grades, highest first; students without a grade are left out."""
    return dense_rank(students(spark, data_dir, "g3"), "g3").select("student_id", "g3", "rank")


SWAP_ADJACENT_SEATS_SQL = """
WITH s AS (SELECT DISTINCT student_id, school FROM students),
r AS (SELECT student_id, school, row_number() OVER (PARTITION BY school ORDER BY student_id) AS seat,
             count(*) OVER (PARTITION BY school) AS n FROM s)
SELECT student_id, school, seat::BIGINT AS seat,
       (CASE WHEN seat % 2 = 1 AND seat = n THEN seat WHEN seat % 2 = 1 THEN seat + 1 ELSE seat - 1 END)::BIGINT AS new_seat
FROM r
"""


def swap_adjacent_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each school, seats by ascending student id; swap 1<->2, 3<->4, ...; an odd last seat stays."""
    seated = swap_adjacent(students(spark, data_dir, "school"), ["student_id"], ["school"])
    return seated.select("student_id", "school", "seat", "new_seat")


PAIR_USERS_STUDENTS_BY_POSITION_SQL = """
WITH u AS (SELECT row_number() OVER (ORDER BY user_id) - 1 AS pos, user_id, occupation FROM survey_users),
s AS (SELECT row_number() OVER (ORDER BY student_id) - 1 AS pos, student_id, school
      FROM (SELECT DISTINCT student_id, school FROM students))
SELECT coalesce(u.pos, s.pos)::BIGINT AS pos, user_id, occupation, student_id, school
FROM u FULL OUTER JOIN s ON u.pos = s.pos
"""


def pair_users_students_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel members (by user id) and students (by student id) side by side by position."""
    users = read_table(spark, data_dir, "survey_users").select("user_id", "occupation")
    pupils = students(spark, data_dir, "school")
    return concat_columns(users, pupils, ["user_id"], ["student_id"]).select(
        "pos", "user_id", "occupation", "student_id", "school"
    )


APPLY_CUSTOM_FUNCTION_SQL = """
SELECT student_id, mjob, lower(trim(mjob, ' ')) AS result FROM (SELECT DISTINCT student_id, mjob FROM students)
"""


def _tidy_job(text: str) -> str:
    return text.strip(" ").lower()


def apply_custom_function(
    spark: SparkSession, data_dir: str, fn: Callable = _tidy_job, column: str = "mjob", return_type: str = "string"
) -> DataFrame:
    """Apply a caller's Python function to every value of a student column.

    The function runs in Arrow batches (pandas UDF); NULL stays NULL.  The
    default tidies a parent's job text (trimmed, lower-cased).
    """
    rows = students(spark, data_dir, column)
    return apply_scalar(rows, column, fn, return_type, out="result")
