"""Re-export all queries and jobs in one namespace. Each is called as ``query(spark, source)``."""

from stallbook.analytics.backlog import fulfilment_backlog
from stallbook.analytics.business import business_summary, status_distribution
from stallbook.analytics.categories import (
    category_concentration,
    category_revenue,
    category_revenue_extremes,
    category_units_extremes,
    weighted_category_revenue,
)
from stallbook.analytics.charts import category_chart_extremes, exploration_charts
from stallbook.analytics.coverage import seller_coverage_by_state
from stallbook.analytics.customers import (
    cohort_retention,
    customer_lifetime_value,
    customer_record_counts,
    order_frequency,
    repeat_rate,
    repeat_rate_by_review,
)
from stallbook.analytics.delivery import (
    delay_box_stats,
    delay_histogram,
    delivery_by_state,
    delivery_days_distribution,
    delivery_detail,
    delivery_stats,
    describe_delivery_times,
    on_time_deliveries,
)
from stallbook.analytics.findings import key_findings
from stallbook.analytics.payments import (
    completion_by_payment,
    payment_installments,
    payment_types,
)
from stallbook.analytics.regions import (
    customers_by_state,
    state_concentration,
    top_cities,
    top_states,
)
from stallbook.analytics.reviews import (
    category_performance,
    category_review_extremes,
    category_reviews,
    review_score_by_delay,
    review_score_distribution,
)
from stallbook.analytics.seasonality import (
    monthly_sales,
    orders_by_hour,
    orders_by_weekday,
    quarterly_revenue,
    seasonal_revenue,
)
from stallbook.analytics.sellers import (
    seller_scorecard,
    top_sellers_by_orders,
    top_sellers_by_sales,
)
from stallbook.dashboard.executive import (
    city_growth,
    executive_page,
    kpi_card_changes,
    kpi_cards,
    leaders_and_laggards,
    product_extremes,
    sliced_kpis,
)
from stallbook.dashboard.sales import (
    new_vs_repeat_customers,
    order_spike_days,
    order_table_view,
    payment_method_trends,
    payment_mix,
    sales_analysis_page,
)
from stallbook.dashboard.saved_views import focus_kpis, focus_orders
from stallbook.dashboard.service import (
    customer_service_page,
    late_cities,
    status_funnel,
    undelivered_orders,
)
from stallbook.dashboard.summaries import approx_customer_rollup, slicer_cube
from stallbook.learning.late_delivery import late_delivery_model
from stallbook.learning.repeat_purchase import repeat_purchase_model
from stallbook.learning.segments import customer_segments
from stallbook.model.dimensions import dim_date, dim_products
from stallbook.model.items import fact_order_items, items_with_reviews
from stallbook.plans.checked_layer import build_checked_layer
from stallbook.plans.cleaning import (
    clean_raw_files,
    ingest_orders_csv,
    ingest_products_csv,
    ingest_reviews_csv,
    rejected_records,
)
from stallbook.plans.distances import build_delivery_distances
from stallbook.plans.export_folder import load_export_folder
from stallbook.plans.modelling import build_order_facts, build_star_schema
from stallbook.plans.order_changes import refresh_changed_months, upsert_order_updates
from stallbook.plans.refresh import refresh_warehouse
from stallbook.plans.reports import (
    dashboard_refresh,
    exploration_report,
    key_metrics_report,
)
from stallbook.plans.status_history import build_status_history
from stallbook.quality.duplicates import (
    duplicate_counts,
    flag_duplicate_geolocations,
    flag_duplicate_products,
    flag_multi_reviews,
    linked_review_groups,
    multi_payment_orders,
    multi_review_orders,
    repeat_customers,
)
from stallbook.quality.filling import fill_missing_product_values
from stallbook.quality.profiles import (
    approx_distinct_keys,
    approx_quartiles,
    describe_numeric,
    describe_text,
    profile_tables,
    table_previews,
)
from stallbook.quality.relationships import (
    incomplete_orders_by_status,
    join_cardinality_checks,
    orphan_key_counts,
    payment_reconciliation,
)
from stallbook.quality.reports import data_overview_report, data_quality_report
from stallbook.streaming.jobs import (
    stream_daily_orders,
    stream_monthly_sales,
    stream_negative_reviews,
    stream_order_status,
)

__all__ = sorted(name for name in dir() if not name.startswith("_"))
