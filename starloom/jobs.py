"""The jobs that the command line can run. Each takes a session and a location."""

from starloom.models import (
    ages,
    assortment,
    classification,
    demand,
    lifetime_value,
    recommendations,
    segmentation,
)
from starloom.plans import bundle_load, catch_up, full_load, lifecycle, table_loads
from starloom.quality import audit, coverage, master_data
from starloom.reports import (
    cubes,
    customers,
    estimates,
    exports,
    portfolio,
    pricing,
    sales,
    segments,
    trends,
)
from starloom.sources import archives, landed_files
from starloom.streaming import intake
from starloom.streaming import sales as sales_streams

JOB_GROUPS = {
    "Intake": (
        archives.extract_bundles,
        landed_files.detect_file_encodings,
        landed_files.validate_feed_files,
        landed_files.stage_transactions,
        landed_files.stage_customers,
        landed_files.stage_articles,
        landed_files.stage_weather,
    ),
    "Loads": (
        full_load.warehouse_full_load,
        full_load.warehouse_publish_gate,
        lifecycle.warehouse_step_by_step,
        lifecycle.warehouse_sql_by_name,
        bundle_load.bundle_etl_run,
        table_loads.load_dim_region,
        table_loads.load_dim_article,
        table_loads.load_dim_customer,
        table_loads.load_dim_date,
        table_loads.load_fact_sales,
        catch_up.article_insert_if_absent,
        catch_up.customer_upsert,
        catch_up.fact_append_late_sales,
        catch_up.recover_orphan_sales,
        catch_up.readmit_orphans,
        catch_up.monthly_summary_refresh,
        catch_up.warehouse_add_year,
    ),
    "Data quality": (
        audit.warehouse_constraint_report,
        master_data.repeated_key_report,
        master_data.feed_profile,
        master_data.taxonomy_conflicts,
        coverage.orphan_key_report,
        coverage.rejected_transactions,
        coverage.load_reconciliation,
        coverage.weather_gaps,
    ),
    "Reports": (
        sales.season_pivot,
        sales.purchasing_customers,
        sales.units_sold,
        sales.sales_by_appearance,
        sales.sales_by_region_type_season,
        sales.region_monthly_sales,
        sales.top_colour_per_season,
        sales.month_pivot,
        sales.week_pivot,
        segments.revenue_share_by_age,
        segments.revenue_share_by_region,
        segments.top_groups_by_age,
        segments.revenue_share_by_membership,
        segments.age_group_affinity,
        segments.buyer_penetration,
        portfolio.portfolio_leaders,
        portfolio.high_volume_low_price,
        portfolio.top_groups_by_region,
        portfolio.top_articles_per_region_week,
        portfolio.article_abc_classes,
        portfolio.unsold_articles,
        trends.daily_sales,
        trends.weekday_channel_sales,
        trends.weather_lift_by_group,
        trends.monthly_growth_by_type,
        cubes.revenue_by_every_attribute,
        cubes.sales_cube,
        cubes.taxonomy_rollup,
        customers.customer_summary,
        customers.customer_rfm_scores,
        customers.customer_revenue_deciles,
        customers.top_customers_per_region,
        customers.cohort_retention,
        customers.basket_profile,
        pricing.underpriced_volume_articles,
        pricing.price_percentiles,
        pricing.markdown_depth,
        estimates.approx_buyers_cube,
        estimates.approx_rolling_buyers,
        estimates.approx_basket_quantiles,
        estimates.approx_best_sellers,
        exports.publish_report_pack,
        exports.sales_wide_export,
    ),
    "Streams": (
        sales_streams.stream_fact_load,
        sales_streams.stream_daily_revenue,
        sales_streams.stream_top_groups_by_region,
        sales_streams.stream_customer_totals,
        intake.stream_late_sales_once,
        intake.stream_customer_upsert,
        intake.stream_file_intake,
    ),
    "Models": (
        assortment.similar_articles,
        assortment.frequent_type_sets,
        assortment.assortment_reach,
        assortment.article_families,
        demand.calendar_weather_baseline,
        demand.demand_forecast,
        demand.price_elasticity,
        segmentation.customer_clusters,
        segmentation.repurchase_propensity,
        lifetime_value.customer_lifetime_value,
        lifetime_value.segment_future_worth,
        recommendations.article_recommendations,
        ages.age_imputation,
        classification.product_group_suggestion,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
