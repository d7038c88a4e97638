import pytest

from quarry.plans import conversations, hierarchy, names, readings, staff, students, survey
from tests.oracle import assert_same, duckdb_frame

CASES = [
    (names.names_at_median, names.NAMES_AT_MEDIAN_SQL),
    (names.name_total_describe, names.NAME_TOTAL_DESCRIBE_SQL),
    (names.busiest_year, names.BUSIEST_YEAR_SQL),
    (names.most_common_gender, names.MOST_COMMON_GENDER_SQL),
    (names.distinct_name_count, names.DISTINCT_NAME_COUNT_SQL),
    (names.most_given_name, names.MOST_GIVEN_NAME_SQL),
    (names.rarest_names, names.RAREST_NAMES_SQL),
    (names.yearly_name_ranking, names.YEARLY_NAME_RANKING_SQL),
    (survey.occupation_age_stats, survey.OCCUPATION_AGE_STATS_SQL),
    (survey.occupation_male_ratio, survey.OCCUPATION_MALE_RATIO_SQL),
    (survey.occupation_gender_mean_age, survey.OCCUPATION_GENDER_MEAN_AGE_SQL),
    (survey.occupation_gender_share, survey.OCCUPATION_GENDER_SHARE_SQL),
    (students.rank_student_scores, students.RANK_STUDENT_SCORES_SQL),
    (students.swap_adjacent_seats, students.SWAP_ADJACENT_SEATS_SQL),
    (students.pair_users_students_by_position, students.PAIR_USERS_STUDENTS_BY_POSITION_SQL),
    (students.apply_custom_function, students.APPLY_CUSTOM_FUNCTION_SQL),
    (staff.people_with_addresses, staff.PEOPLE_WITH_ADDRESSES_SQL),
    (staff.people_address_outer, staff.PEOPLE_ADDRESS_OUTER_SQL),
    (staff.second_highest_salary, staff.SECOND_HIGHEST_SALARY_SQL),
    (staff.nth_highest_salary, staff.NTH_HIGHEST_SALARY_SQL),
    (staff.salary_rank_function, staff.SALARY_RANK_FUNCTION_SQL),
    (hierarchy.manager_rollup, hierarchy.MANAGER_ROLLUP_SQL),
    (staff.earning_more_than_manager, staff.EARNING_MORE_THAN_MANAGER_SQL),
    (staff.duplicate_emails, staff.DUPLICATE_EMAILS_SQL),
    (staff.customers_without_orders, staff.CUSTOMERS_WITHOUT_ORDERS_SQL),
    (staff.department_top_earners, staff.DEPARTMENT_TOP_EARNERS_SQL),
    (staff.contacts_union, staff.CONTACTS_UNION_SQL),
    (readings.consecutive_readings, readings.CONSECUTIVE_READINGS_SQL),
    (conversations.drop_nth_latest_turn, conversations.DROP_NTH_LATEST_TURN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same(job(spark, table_dir), sql, table_dir)


WRITING = [
    (names.name_totals, names.NAME_TOTALS_SQL),
    (students.student_feature_prep, students.STUDENT_FEATURE_PREP_SQL),
    (survey.read_pipe_delimited_users, survey.READ_PIPE_DELIMITED_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", WRITING, ids=[c[0].__name__ for c in WRITING])
def test_written_tables_match_sql(spark, table_dir, tmp_path, job, sql):
    assert_same(job(spark, table_dir, str(tmp_path)), sql, table_dir)


def test_approx_distinct_names_within_bound(spark, table_dir):
    exact = duckdb_frame(names.APPROX_DISTINCT_NAMES_EXACT_SQL, table_dir).iloc[0, 0]
    approx = names.approx_distinct_names(spark, table_dir).collect()[0][0]
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_quartiles_rank_within_bound(spark, table_dir):
    totals = duckdb_frame(
        "SELECT sum(births)::BIGINT AS b FROM name_counts GROUP BY name ORDER BY b", table_dir
    )["b"].tolist()
    n = len(totals)
    row = names.approx_name_total_quartiles(spark, table_dir).collect()[0]
    for p, v in zip((0.25, 0.5, 0.75), row):
        assert v in totals
        # some rank of v (1-based) lies within 0.01 * n of p * n
        lo = totals.index(v) + 1
        hi = n - totals[::-1].index(v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
