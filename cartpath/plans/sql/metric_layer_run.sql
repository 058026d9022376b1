select 1 as run_order, 'overview_kpis' as metric, count(*) as n_rows from overview_kpis
union all select 2, 'daily_trend', count(*) from daily_trend
union all select 3, 'top_categories', count(*) from top_categories where ranking = 'revenue'
union all select 4, 'top_products', count(*) from top_products where ranking = 'views' and place <= 5
union all select 5, 'high_view_low_conversion_products', least(count(*), 5) from high_view_low_conversion_products
union all select 6, 'agg_category_metrics', count(*) from agg_category_metrics where view_events >= 500
union all select 7, 'agg_brand_metrics', least(count(*), 30) from agg_brand_metrics where view_events >= 500
union all select 8, 'user_segments', count(*) from user_segments
union all select 9, 'agg_price_band_metrics', count(*) from agg_price_band_metrics
union all select 10, 'category_share_gap', least(count(*), 5) from category_share_gap
union all select 11, 'cart_abandonment_by_category', least(count(*), 5) from cart_abandonment_by_category
