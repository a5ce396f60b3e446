"""Registry of built-in queries. Each takes a SparkSession and data directory and returns a DataFrame.

Queries that write use a new directory under ``spark.checkpoint.dir``, never the data directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakemetrics.models import (
    categories,
    forecast,
    projection,
    repeat,
    segments,
    sentiment,
)
from lakemetrics.plans import (
    daily,
    loan_tables,
    purchases,
    scripts,
    stage,
    uploads,
    warehouse,
)
from lakemetrics.reports.customers import behavior, value
from lakemetrics.reports.dashboard import drilldown, estimates, series
from lakemetrics.reports.loans import flows, groups
from lakemetrics.reports.quality import deliveries, snapshots
from lakemetrics.reports.sales import products, revenue

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "approx_amount_quantiles": estimates.approx_amount_quantiles_query,
    "approx_distinct_borrowers": estimates.approx_distinct_borrowers_query,
    "approx_frequent_products": products.approx_frequent_products_query,
    "borrower_behavior_by_category": behavior.borrower_behavior_by_category_query,
    "category_branch_totals": drilldown.category_branch_totals_query,
    "category_calendar_series": series.category_calendar_series_query,
    "category_count_forecast": forecast.category_count_forecast_query,
    "category_daily_change": series.category_daily_change_query,
    "category_flow_bridge": flows.category_flow_bridge_query,
    "category_mix_projection": projection.category_mix_projection_query,
    "category_period_summary": series.category_period_summary_query,
    "category_share_rank": series.category_share_rank_query,
    "category_spelling_clusters": groups.category_spelling_clusters_query,
    "category_tracker": daily.category_tracker_query,
    "category_trend": series.category_trend_query,
    "cleaned_category_tracker": drilldown.cleaned_category_tracker_query,
    "country_revenue_totals": revenue.country_revenue_totals_query,
    "customer_metric_coverage": behavior.customer_metric_coverage_query,
    "customer_metric_load": warehouse.customer_metric_load_query,
    "customer_rolling_metric": behavior.customer_rolling_metric_query,
    "customer_segments": segments.customer_segments_query,
    "customer_value_scores": value.customer_value_scores_query,
    "extract_column_profile": deliveries.extract_column_profile_query,
    "latest_snapshot": series.latest_snapshot_query,
    "linked_borrower_groups": groups.linked_borrower_groups_query,
    "loan_audit_sample": snapshots.loan_audit_sample_query,
    "loan_category_history": loan_tables.loan_category_history_query,
    "loan_change_feed": loan_tables.loan_change_feed_query,
    "loan_cohort_retention": flows.loan_cohort_retention_query,
    "loan_csv_scan": uploads.loan_csv_scan_query,
    "loan_extract_conform": deliveries.loan_extract_conform_query,
    "loan_extract_landing": daily.loan_extract_landing_query,
    "loan_snapshot_scan": daily.loan_snapshot_scan_query,
    "loan_uploads_to_tracker": uploads.loan_uploads_to_tracker_query,
    "loans_as_of": loan_tables.loans_as_of_query,
    "loans_sorted_export": loan_tables.loans_sorted_export_query,
    "missing_category_prediction": categories.missing_category_prediction_query,
    "products_bought_together": products.products_bought_together_query,
    "purchase_lateness_report": revenue.purchase_lateness_report_query,
    "purchase_quarantine": purchases.purchase_quarantine_query,
    "purchase_staging_load": purchases.purchase_staging_load_query,
    "repeat_purchase_prediction": repeat.repeat_purchase_prediction_query,
    "returns_matched_to_purchases": revenue.returns_matched_to_purchases_query,
    "review_sentiment_effects": sentiment.review_sentiment_effects_query,
    "review_table_load": warehouse.review_table_load_query,
    "serving_table_setup": stage.serving_table_setup_query,
    "snapshot_quality_audit": snapshots.snapshot_quality_audit_query,
    "stale_snapshot_check": snapshots.stale_snapshot_check_query,
    "standardized_category_tracker": groups.standardized_category_tracker_query,
    "top_borrowers_per_category": drilldown.top_borrowers_per_category_query,
    "top_products_per_country": products.top_products_per_country_query,
    "tracker_anomaly_flags": series.tracker_anomaly_flags_query,
    "upload_validation": deliveries.upload_validation_query,
    "warehouse_sql_script": scripts.warehouse_sql_script_query,
}
