select 'dim_product' as table_name, 'copy' as kind, count(*) as n_rows from dim_product
union all select 'dim_category', 'copy', count(*) from dim_category
union all select 'agg_daily_funnel', 'copy', count(*) from agg_daily_funnel
union all select 'agg_product_metrics', 'copy', count(*) from agg_product_metrics
union all select 'agg_category_metrics', 'copy', count(*) from agg_category_metrics
union all select 'agg_brand_metrics', 'copy', count(*) from agg_brand_metrics
union all select 'agg_price_band_metrics', 'copy', count(*) from agg_price_band_metrics
union all select 'cloud_overview_kpis', 'result', count(*) from overview_kpis
union all select 'cloud_macro_funnel_stages', 'result', count(*) from funnel_stages
union all select 'cloud_category_movers', 'result', least(count(*), 60) from category_month_changes
union all select 'cloud_new_vs_returning_weekly', 'result', count(*) from new_vs_returning
union all select 'cloud_user_segments', 'result', count(*) from user_segments
union all select 'cloud_repeat_purchase_summary', 'result', count(*) from repeat_purchase
union all select 'cloud_category_price_band', 'result', count(*) from category_band_cells where viewed_pairs >= 20
union all select 'cloud_category_abandonment', 'result', count(*) from category_abandonment_ranks
