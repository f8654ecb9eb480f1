"""Registry of the library's jobs by name, each a function of (spark, table_folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartlens.plans import approx, descriptive, history, landing, mining, models, reports, timing
from cartlens.streaming import jobs as streaming

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    # descriptive
    "table_profile": descriptive.table_profile,
    "distinct_counts": descriptive.distinct_counts,
    "distinct_users": descriptive.distinct_users,
    "basket_sizes": descriptive.basket_sizes,
    "small_baskets": descriptive.small_baskets,
    "basket_size_distribution": descriptive.basket_size_distribution,
    "basket_size_by_dow": descriptive.basket_size_by_dow,
    "union_lines": descriptive.union_lines,
    "order_lookup": descriptive.order_lookup,
    "orders_per_user": descriptive.orders_per_user,
    "avg_basket_size": descriptive.avg_basket_size,
    "avg_reorder_interval": descriptive.avg_reorder_interval,
    "items_per_user": descriptive.items_per_user,
    "user_activity": descriptive.user_activity,
    "user_order_profile": descriptive.user_order_profile,
    "user_products": descriptive.user_products,
    "lines_with_orders": descriptive.lines_with_orders,
    "orders_with_size": descriptive.orders_with_size,
    "product_frequency": descriptive.product_frequency,
    "top_products": descriptive.top_products,
    "product_labels": descriptive.product_labels,
    "product_reorder_rate": descriptive.product_reorder_rate,
    "product_reorder_gap": descriptive.product_reorder_gap,
    "top_products_per_department": descriptive.top_products_per_department,
    "department_share_of_lines": descriptive.department_share_of_lines,
    "aisle_share_of_lines": descriptive.aisle_share_of_lines,
    "duplicate_product_names": descriptive.duplicate_product_names,
    "orders_by_dow": descriptive.orders_by_dow,
    "orders_by_hour": descriptive.orders_by_hour,
    "dow_hour_heatmap": descriptive.dow_hour_heatmap,
    "reorder_interval_counts": descriptive.reorder_interval_counts,
    "basket_size_histogram": descriptive.basket_size_histogram,
    "reorder_interval_histogram": descriptive.reorder_interval_histogram,
    "orders_items_correlation": descriptive.orders_items_correlation,
    "sales_cube": descriptive.sales_cube,
    # time of day
    "department_lines": timing.department_lines,
    "product_lines": timing.product_lines,
    "daypart_share": timing.daypart_share,
    "dow_daypart_counts": timing.dow_daypart_counts,
    "weekend_daypart_share": timing.weekend_daypart_share,
    "department_by_dow": timing.department_by_dow,
    "department_by_hour": timing.department_by_hour,
    "product_daypart_counts": timing.product_daypart_counts,
    "hourly_features": timing.hourly_features,
    "department_daypart_all": timing.department_daypart_all,
    "chi_square_dow_daypart": timing.chi_square_dow_daypart,
    "department_chi_square_all": timing.department_chi_square_all,
    "department_morning_confidence": timing.department_morning_confidence,
    "name_word_dayparts": timing.name_word_dayparts,
    "chi_square_hour_uniform": timing.chi_square_hour_uniform,
    # mining
    "order_baskets": mining.order_baskets,
    "frequent_itemsets": mining.frequent_itemsets,
    "association_rules": mining.association_rules,
    "recommend_items": mining.recommend_items,
    "department_itemsets": mining.department_itemsets,
    "product_pair_counts": mining.product_pair_counts,
    "department_pair_lift": mining.department_pair_lift,
    "aisle_itemsets": mining.aisle_itemsets,
    "aisle_order_sequences": mining.aisle_order_sequences,
    "product_communities": mining.product_communities,
    "sampled_frequent_itemsets": mining.sampled_frequent_itemsets,
    "mining_support_search": mining.mining_support_search,
    # approximate
    "approx_distinct_users": approx.approx_distinct_users,
    "approx_basket_size_quantiles": approx.approx_basket_size_quantiles,
    "approx_heavy_products": approx.approx_heavy_products,
    "approx_distinct_products_per_department": approx.approx_distinct_products_per_department,
    # landing and quality
    "load_basket_tables": landing.load_basket_tables,
    "orders_merge_latest": landing.orders_merge_latest,
    "order_version_history": landing.order_version_history,
    "line_mart_refresh": landing.line_mart_refresh,
    "results_json_export": landing.results_json_export,
    "split_lines_by_eval_set": landing.split_lines_by_eval_set,
    "line_quality_report": landing.line_quality_report,
    # purchase history
    "reorder_flag_audit": history.reorder_flag_audit,
    "customer_product_history": history.customer_product_history,
    "product_purchase_cycle": history.product_purchase_cycle,
    "first_order_basket_profile": history.first_order_basket_profile,
    "substitute_products": history.substitute_products,
    "repeat_purchase_curve": history.repeat_purchase_curve,
    "cohort_retention": history.cohort_retention,
    # reports
    "order_statistics_report": reports.order_statistics_report,
    "department_daypart_study": reports.department_daypart_study,
    "prior_basket_mining": reports.prior_basket_mining,
    # models
    "reorder_prediction": models.reorder_prediction,
    "user_time_clusters": models.user_time_clusters,
    "next_basket_recommendation": models.next_basket_recommendation,
    "new_product_recommendation": models.new_product_recommendation,
    # streaming
    "lines_stream_ingest": streaming.lines_stream_ingest,
    "orders_stream_upsert": streaming.orders_stream_upsert,
    "stream_basket_sizes": streaming.stream_basket_sizes,
    "stream_product_frequency": streaming.stream_product_frequency,
    "stream_top_products": streaming.stream_top_products,
    "stream_department_daypart_counts": streaming.stream_department_daypart_counts,
    "stream_orders_by_dow_hour": streaming.stream_orders_by_dow_hour,
    "stream_user_activity": streaming.stream_user_activity,
    "stream_daily_load_counts": streaming.stream_daily_load_counts,
    "stream_overdue_products": streaming.stream_overdue_products,
}


def run(spark: SparkSession, name: str, table_folder: str, **params) -> DataFrame:
    """Run one job by name over the tables in ``table_folder``."""
    if name not in JOBS:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}")
    return JOBS[name](spark, table_folder, **params)
