-- The categories with at least 1000 views, with the percentages that lists show.
select
    * rename (pct_of_total_views as view_share, pct_of_total_revenue as revenue_share),
    round((100 * view_to_cart_rate)::decimal(38, 10), 2)::double as view_to_cart_pct,
    round((100 * cart_to_purchase_rate)::decimal(38, 10), 2)::double as cart_to_purchase_pct,
    round((100 * overall_conversion_rate)::decimal(38, 10), 2)::double as overall_conversion_pct,
    round((100 * pct_of_total_views)::decimal(38, 10), 2)::double as pct_of_total_views,
    round((100 * pct_of_total_revenue)::decimal(38, 10), 2)::double as pct_of_total_revenue
from agg_category_metrics
where view_events >= 1000
