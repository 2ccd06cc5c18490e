"""Test that every query expressible in SQL returns the same columns and rows as DuckDB."""

import pytest

from feedmill.plans.indicators import queries as indicators
from feedmill.plans.indicators import sql as indicators_sql
from feedmill.plans.metrics import queries as metrics
from feedmill.plans.metrics import sql as metrics_sql
from feedmill.plans.places import queries as places
from feedmill.plans.places import sql as places_sql
from feedmill.plans.reviews import queries as reviews
from feedmill.plans.reviews import sql as reviews_sql
from feedmill.plans.sales import queries as sales
from feedmill.plans.sales import sql as sales_sql
from feedmill.streaming import queries as streams
from feedmill.streaming import sql as streams_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    places.json_array_scan: places_sql.CLEANED_CRAWLED_PLACES,
    places.places_ranking_job: places_sql.RANKED_CRAWLED_PLACES,
    places.places_rank_query: places_sql.RANKING,
    places.places_csv_export: places_sql.EXPORTED_PLACES,
    places.places_validation: places_sql.RULE_VIOLATIONS,
    places.snapshot_changes_job: places_sql.SNAPSHOT_CHANGES,
    places.sql_table_query: places_sql.WELL_RATED_COUNTS,
    places.ranking_preview: places_sql.RANKING_HEAD,
    places.rank_matching_category: places_sql.RESTAURANT_RANKING,
    places.top_places_per_category: places_sql.TOP_CURRENT_PLACES,
    places.rating_distribution: places_sql.DAILY_RATING_DISTRIBUTION,
    places.category_rating_summary: places_sql.CATEGORY_RATINGS,
    places.place_review_audit: places_sql.REVIEW_AUDIT,
    places.place_rating_history: places_sql.RATING_HISTORY,
    metrics.place_file_status: metrics_sql.FILE_STATUSES,
    metrics.run_rating_summary: metrics_sql.RUN_SUMMARIES,
    metrics.daily_metric_job: metrics_sql.DAILY_MEASURES,
    metrics.metrics_upsert: metrics_sql.STORED_METRICS,
    metrics.latest_metrics: metrics_sql.MOST_RECENT_METRICS,
    metrics.key_lookup: metrics_sql.LATEST_METRIC,
    metrics.daily_metric_trend: metrics_sql.CALENDAR_TREND,
    reviews.explode_reviews: reviews_sql.FLATTENED_CRAWLED_REVIEWS,
    reviews.reviews_batch_flatten: reviews_sql.FLATTENED_REVIEWS,
    reviews.review_history_job: reviews_sql.REVIEW_HISTORY,
    indicators.hdi_ingest: indicators_sql.DECODED_HDI,
    indicators.wdi_ingest: indicators_sql.DECODED_TRACKED_WDI,
    indicators.hdi_clean: indicators_sql.COMPLETE_HDI,
    indicators.hdi_clean_interpolated: indicators_sql.INTERPOLATED_HDI,
    indicators.wdi_clean: indicators_sql.COMPLETE_WDI_CELLS,
    indicators.wdi_clean_interpolated: indicators_sql.INTERPOLATED_WDI_CELLS,
    indicators.indicators_integrate: indicators_sql.MERGED_PANEL,
    indicators.indicators_add_formulas: indicators_sql.PANEL_WITH_FORMULAS,
    indicators.hdi_categorize_in_place: indicators_sql.LABELLED_HDI,
    indicators.indicators_curate: indicators_sql.CURATED_PANEL,
    indicators.indicators_curate_interpolated: indicators_sql.INTERPOLATED_CURATED_PANEL,
    indicators.indicators_refresh_job: indicators_sql.CURATED_PANEL_FROM_RESPONSES,
    indicators.wdi_page_audit: indicators_sql.PAGINATION_AUDIT,
    indicators.join_cardinality_check: indicators_sql.DUPLICATE_KEYS,
    indicators.join_unmatched_keys: indicators_sql.UNMATCHED_KEYS,
    indicators.null_profile: indicators_sql.MISSING_VALUES,
    indicators.feed_coverage: indicators_sql.COVERAGE,
    indicators.row_reconciliation: indicators_sql.ROW_COUNT_RECONCILIATION,
    indicators.conflicting_observations: indicators_sql.CONFLICTS,
    indicators.series_gaps: indicators_sql.YEAR_GAPS,
    indicators.hdi_level_counts: indicators_sql.LEVEL_COUNTS,
    indicators.report_trend: indicators_sql.LONGEST_COUNTRY_TREND,
    indicators.report_correlation: indicators_sql.CORRELATION,
    indicators.report_detail_export: indicators_sql.TRACKED_DETAILS,
    indicators.country_rank_by_year: indicators_sql.YEARLY_RANKS,
    indicators.indicator_growth: indicators_sql.YEARLY_GROWTH,
    indicators.hdi_level_transitions: indicators_sql.LEVEL_TRANSITIONS,
    indicators.hdi_trend_forecast: indicators_sql.HDI_FORECAST,
    sales.sales_marts_build: sales_sql.SALES_FACT,
    sales.model_views: sales_sql.SALES_FACT,
    sales.stg_orders: sales_sql.STAGED_ORDERS,
    sales.dim_customers: sales_sql.CUSTOMER_DIMENSION,
    sales.fact_sales_incremental: sales_sql.CORRECTED_SALES_FACT,
    sales.order_cast_failures: sales_sql.CAST_FAILURES,
    sales.marts_check_report: sales_sql.CHECK_REPORT,
    sales.check_unique: sales_sql.REPEATED_KEYS,
    sales.check_not_null: sales_sql.MISSING_VALUES,
    sales.check_relationships: sales_sql.ORPHANED_SALES,
    sales.check_positive_amount: sales_sql.NON_POSITIVE_SALES,
    sales.orders_reconciliation: sales_sql.ORDER_COUNT_RECONCILIATION,
    sales.order_arrival_lag: sales_sql.ARRIVAL_LAGS,
    sales.sales_by_city_month: sales_sql.MONTHLY_CITY_SALES,
    sales.top_products_per_city: sales_sql.TOP_PRODUCTS,
    sales.customer_sales_summary: sales_sql.CUSTOMER_TOTALS,
    sales.product_sales_summary: sales_sql.PRODUCT_TOTALS,
    streams.reviews_arrival_job: streams_sql.STAGED_REVIEWS,
    streams.stream_archive_ledger: streams_sql.FILE_LEDGER,
    streams.stream_daily_metric: metrics_sql.DAILY_MEASURES,
    streams.stream_hourly_rating: streams_sql.HOURLY_RATINGS,
    streams.stream_places_upsert: streams_sql.CURRENT_PLACES,
    streams.stream_indicator_revisions: streams_sql.LATEST_OBSERVATIONS,
    streams.stream_daily_sales: streams_sql.DAILY_SALES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
