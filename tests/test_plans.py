"""Plan properties of the jobs: no cross products, Python only where intended,
and the same answer however the input files are split."""

import os

import pytest

from tests import test_order_lines, test_sequences_sql, test_tables_sql
from tests.oracle import spark_rows

JOBS = [job for job, _ in test_order_lines.CASES + test_tables_sql.CASES + test_sequences_sql.CASES]
# jobs that run Python inside tasks on purpose: the caller-supplied function
PYTHON_JOBS = {"apply_custom_function"}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_cross_product_or_stray_python(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if job.__name__ not in PYTHON_JOBS:
        assert "EvalPython" not in plan


@pytest.fixture(scope="module")
def resplit(spark, sf001, tmp_path_factory):
    """The same tables written as several files each, with rows in another order."""
    folder = tmp_path_factory.mktemp("resplit")
    for name in ("order_lines", "name_counts", "students", "survey_users", "staff", "events", "readings", "conversations"):
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        df.repartition(7).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


INVARIANT = [
    test_order_lines.ol.order_lines_row_index,
    test_order_lines.ol.order_lines_sorted_by_item,
    test_order_lines.ol.order_lines_head,
    test_order_lines.ol.order_lines_tail,
    test_order_lines.ol.identical_baskets,
    test_order_lines.ol.expensive_unique_items,
    test_tables_sql.names.name_total_describe,
    test_tables_sql.students.swap_adjacent_seats,
    test_tables_sql.students.pair_users_students_by_position,
    test_tables_sql.students.rank_student_scores,
    test_sequences_sql.events.best_value_run,
    test_sequences_sql.events.amount_pair_match,
    test_sequences_sql.events.longest_type_streak,
    test_sequences_sql.hierarchy.reporting_components,
]


@pytest.mark.parametrize("job", INVARIANT, ids=[j.__name__ for j in INVARIANT])
def test_same_answer_for_resplit_input(spark, sf001, resplit, job):
    assert spark_rows(job(spark, resplit)) == spark_rows(job(spark, sf001))
