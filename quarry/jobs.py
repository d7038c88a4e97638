"""Every job by name, for running jobs by name (see ``python -m quarry``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import (
    conversations,
    events,
    hierarchy,
    names,
    order_lines,
    readings,
    sales,
    staff,
    students,
    survey,
    uploads,
    wine,
)
from quarry.streaming import order_revenue, reading_streaks, scoring, visits
from quarry.streaming import uploads as upload_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # order-line export
    "ingest_order_lines": order_lines.ingest_order_lines,
    "reprocess_quarantined_lines": order_lines.reprocess_quarantined_lines,
    "order_overview": order_lines.order_overview,
    "average_revenue_per_order": order_lines.average_revenue_per_order,
    "order_totals_scatter": order_lines.order_totals_scatter,
    "top_items_by_quantity": order_lines.top_items_by_quantity,
    "top_items_by_average_price": order_lines.top_items_by_average_price,
    "most_ordered_item": order_lines.most_ordered_item,
    "most_ordered_choice": order_lines.most_ordered_choice,
    "item_quantity_totals": order_lines.item_quantity_totals,
    "item_line_counts": order_lines.item_line_counts,
    "distinct_menu_combinations": order_lines.distinct_menu_combinations,
    "expensive_unique_items": order_lines.expensive_unique_items,
    "item_unit_prices": order_lines.item_unit_prices,
    "quantity_at_max_price": order_lines.quantity_at_max_price,
    "topping_counts": order_lines.topping_counts,
    "most_common_topping": order_lines.most_common_topping,
    "approx_distinct_choices": order_lines.approx_distinct_choices,
    "order_lines_profile": order_lines.order_lines_profile,
    "order_lines_head": order_lines.order_lines_head,
    "order_lines_tail": order_lines.order_lines_tail,
    "order_lines_row_index": order_lines.order_lines_row_index,
    "order_lines_sorted_by_item": order_lines.order_lines_sorted_by_item,
    "repeated_items_in_order": order_lines.repeated_items_in_order,
    "identical_baskets": order_lines.identical_baskets,
    "price_summary": order_lines.price_summary,
    "multi_unit_line_totals": order_lines.multi_unit_line_totals,
    "daily_order_revenue": order_lines.daily_order_revenue,
    "item_order_totals": order_lines.item_order_totals,
    "items_bought_together": order_lines.items_bought_together,
    "price_meaning_check": order_lines.price_meaning_check,
    "reingest_order_lines": order_lines.reingest_order_lines,
    "stream_item_revenue_hourly": order_revenue.stream_item_revenue_hourly,
    # births per name
    "name_totals": names.name_totals,
    "names_at_median": names.names_at_median,
    "name_total_describe": names.name_total_describe,
    "approx_distinct_names": names.approx_distinct_names,
    "approx_name_total_quartiles": names.approx_name_total_quartiles,
    "busiest_year": names.busiest_year,
    "most_common_gender": names.most_common_gender,
    "distinct_name_count": names.distinct_name_count,
    "most_given_name": names.most_given_name,
    "rarest_names": names.rarest_names,
    "yearly_name_ranking": names.yearly_name_ranking,
    # survey panel and students
    "occupation_age_stats": survey.occupation_age_stats,
    "occupation_male_ratio": survey.occupation_male_ratio,
    "occupation_gender_mean_age": survey.occupation_gender_mean_age,
    "occupation_gender_share": survey.occupation_gender_share,
    "read_pipe_delimited_users": survey.read_pipe_delimited_users,
    "student_feature_prep": students.student_feature_prep,
    "rank_student_scores": students.rank_student_scores,
    "swap_adjacent_seats": students.swap_adjacent_seats,
    "pair_users_students_by_position": students.pair_users_students_by_position,
    "apply_custom_function": students.apply_custom_function,
    # staff, people, customers, readings, conversations
    "people_with_addresses": staff.people_with_addresses,
    "people_address_outer": staff.people_address_outer,
    "second_highest_salary": staff.second_highest_salary,
    "nth_highest_salary": staff.nth_highest_salary,
    "salary_rank_function": staff.salary_rank_function,
    "earning_more_than_manager": staff.earning_more_than_manager,
    "duplicate_emails": staff.duplicate_emails,
    "customers_without_orders": staff.customers_without_orders,
    "department_top_earners": staff.department_top_earners,
    "contacts_union": staff.contacts_union,
    "consecutive_readings": readings.consecutive_readings,
    "stream_reading_streaks": reading_streaks.stream_reading_streaks,
    "drop_nth_latest_turn": conversations.drop_nth_latest_turn,
    "reporting_loops": hierarchy.reporting_loops,
    "reporting_components": hierarchy.reporting_components,
    "salary_path_sums": hierarchy.salary_path_sums,
    "manager_rollup": hierarchy.manager_rollup,
    # events
    "amount_pair_match": events.amount_pair_match,
    "max_value_gain": events.max_value_gain,
    "best_value_run": events.best_value_run,
    "merged_activity_intervals": events.merged_activity_intervals,
    "leave_one_out_product": events.leave_one_out_product,
    "same_day_type_multiset": events.same_day_type_multiset,
    "balanced_event_nesting": events.balanced_event_nesting,
    "longest_type_streak": events.longest_type_streak,
    "longest_distinct_type_run": events.longest_distinct_type_run,
    "purchase_day_islands": events.purchase_day_islands,
    # uploads
    "validate_uploads": uploads.validate_uploads,
    "sanitize_upload_names": uploads.sanitize_upload_names,
    "ingest_uploads": uploads.ingest_uploads,
    "list_stored_files": uploads.list_stored_files,
    "fetch_stored_files": uploads.fetch_stored_files,
    "stored_file_versions": uploads.stored_file_versions,
    "stream_upload_ingest": upload_stream.stream_upload_ingest,
    # wine model
    "wine_feature_correlations": wine.wine_feature_correlations,
    "wine_feature_selection": wine.wine_feature_selection,
    "wine_train_test_split": wine.wine_train_test_split,
    "train_wine_forest": wine.train_wine_forest,
    "model_roundtrip": wine.model_roundtrip,
    "wine_model_evaluation": wine.wine_model_evaluation,
    "prediction_input_drift": wine.prediction_input_drift,
    "score_prediction_requests": wine.score_prediction_requests,
    "stream_score_prediction_requests": scoring.stream_score_prediction_requests,
    # sales, visits and checks
    "stream_user_sessions": visits.stream_user_sessions,
    "stream_signups_without_purchase": visits.stream_signups_without_purchase,
    "purchases_with_last_view": events.purchases_with_last_view,
    "clicks_before_purchase": events.clicks_before_purchase,
    "significant_value_changes": events.significant_value_changes,
    "active_users_by_period": events.active_users_by_period,
    "kitchen_load_at_order": sales.kitchen_load_at_order,
    "revenue_subtotals": sales.revenue_subtotals,
    "frequent_menu_combinations": sales.frequent_menu_combinations,
    "custom_aggregate_per_item": sales.custom_aggregate_per_item,
    "unit_price_revenue": sales.unit_price_revenue,
    "publish_name_counts": names.publish_name_counts,
    "broken_references": staff.broken_references,
    "wine_feature_set_comparison": wine.wine_feature_set_comparison,
}
