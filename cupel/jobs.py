"""Registry of the report, audit, model and load jobs available to ``cupel run``, keyed by name.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the sources as Parquet tables or bronze directories.
"""

from cupel.bronze import annual, upload_checks, upload_landing
from cupel.gold import all_sales, analyst_sql, net_order_lines, star, views
from cupel.models import demand, recommendations, repurchase, return_risk, segments
from cupel.quality import arrivals, completeness, drift, keys, profile
from cupel.reports import baskets, customers, estimates, products, revenue
from cupel.silver import (
    changes,
    customer_clusters,
    customer_history,
    evolution,
    gates,
    order_lines,
    preview,
    repair,
    uploads,
)
from cupel.silver.customers import silver_closed_account_purge, silver_customers_upsert
from cupel.streaming.customers import stream_customer_upsert
from cupel.streaming.returns import stream_returns_to_sales
from cupel.streaming.sales import stream_daily_country_revenue, stream_sales_dedup
from cupel.streaming.uploads import stream_upload_intake

JOBS = {
    job.__name__: job
    for job in (
        annual.bronze_split_by_year,
        upload_checks.bronze_header_check,
        upload_checks.bronze_schema_inference,
        upload_checks.uploads_duplicate_files,
        upload_checks.uploads_malformed_lines,
        upload_landing.bronze_folder_pattern_scan,
        upload_landing.bronze_land_uploads,
        changes.silver_customers_delta,
        customer_clusters.customer_duplicate_clusters,
        customer_history.customer_snapshot_diff,
        customer_history.silver_customer_history,
        evolution.silver_schema_evolution,
        gates.silver_sales_quarantine,
        gates.silver_strict_date_gate,
        order_lines.silver_sales_upsert,
        preview.dataset_preview,
        repair.silver_sales_repair,
        silver_closed_account_purge,
        silver_customers_upsert,
        uploads.landed_uploads_to_silver,
        uploads.uploads_to_silver,
        all_sales.gold_all_sales,
        analyst_sql.gold_adhoc_sql,
        net_order_lines.gold_net_order_lines,
        star.gold_sales_star,
        views.gold_views_publish,
        arrivals.daily_volume_anomalies,
        arrivals.sales_late_arrivals,
        completeness.sales_delivery_gaps,
        completeness.sales_missing_lines,
        completeness.sales_repeat_overstatement,
        completeness.uploads_unlanded_files,
        drift.sales_annual_drift,
        keys.dimension_missing_members,
        keys.referential_integrity_audit,
        keys.returns_match_sales,
        keys.sales_key_conflicts,
        keys.silver_recode_collisions,
        profile.bronze_column_profile,
        baskets.basket_product_pairs,
        customers.customer_cohort_retention,
        customers.customer_lifetime_value,
        customers.customer_purchase_sequence,
        customers.customer_rfm_scores,
        customers.sales_by_occupation_as_of,
        estimates.approx_distinct_customers,
        estimates.approx_heavy_keys,
        estimates.approx_order_value_quantiles,
        products.dormant_products,
        products.product_abc_classes,
        products.product_return_rate,
        products.product_successor_chains,
        products.stock_age_by_subcategory,
        products.top_products_by_country,
        revenue.category_quarter_pivot,
        revenue.daily_rolling_sales,
        revenue.monthly_revenue,
        revenue.order_summary,
        revenue.territory_rollup,
        stream_customer_upsert,
        stream_daily_country_revenue,
        stream_returns_to_sales,
        stream_sales_dedup,
        stream_upload_intake,
        demand.weekly_demand_forecast,
        recommendations.product_recommendations,
        repurchase.customer_repurchase_model,
        return_risk.return_risk_model,
        segments.customer_segments,
    )
}
