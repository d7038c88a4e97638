import pytest

from quarry.plans import events, hierarchy
from tests.oracle import assert_same

CASES = [
    (events.amount_pair_match, events.AMOUNT_PAIR_MATCH_SQL),
    (events.max_value_gain, events.MAX_VALUE_GAIN_SQL),
    (events.best_value_run, events.BEST_VALUE_RUN_SQL),
    (events.merged_activity_intervals, events.MERGED_ACTIVITY_INTERVALS_SQL),
    (events.leave_one_out_product, events.LEAVE_ONE_OUT_PRODUCT_SQL),
    (events.same_day_type_multiset, events.SAME_DAY_TYPE_MULTISET_SQL),
    (events.balanced_event_nesting, events.BALANCED_EVENT_NESTING_SQL),
    (events.longest_type_streak, events.LONGEST_TYPE_STREAK_SQL),
    (events.longest_distinct_type_run, events.LONGEST_DISTINCT_TYPE_RUN_SQL),
    (events.purchase_day_islands, events.PURCHASE_DAY_ISLANDS_SQL),
    (hierarchy.reporting_loops, hierarchy.REPORTING_LOOPS_SQL),
    (hierarchy.reporting_components, hierarchy.REPORTING_COMPONENTS_SQL),
    (hierarchy.salary_path_sums, hierarchy.SALARY_PATH_SUMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), sql, table_dir)
