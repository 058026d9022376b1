select
    1 as stage,
    'fact_events' as table_name,
    count(*) as n_rows,
    coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as revenue
from fact_events
union all
select 2, 'dim_product', count(*), null
from dim_product
union all
select 3, 'dim_category', count(*), null
from dim_category
union all
select 4, 'session_summary', count(*), coalesce(sum(revenue::decimal(18, 2)), 0)::double
from session_summary
union all
select 5, 'session_product_funnel', count(*), null
from session_product_funnel
union all
select 6, 'agg_daily_funnel', count(*), coalesce(sum(revenue::decimal(18, 2)), 0)::double
from agg_daily_funnel
union all
select 7, 'agg_product_metrics', count(*), coalesce(sum(revenue::decimal(18, 2)), 0)::double
from agg_product_metrics
union all
select 8, 'agg_category_metrics', count(*), coalesce(sum(revenue::decimal(18, 2)), 0)::double
from agg_category_metrics
union all
select 9, 'agg_brand_metrics', count(*), coalesce(sum(revenue::decimal(18, 2)), 0)::double
from agg_brand_metrics
union all
select 10, 'agg_price_band_metrics', count(*), coalesce(sum(revenue::decimal(18, 2)), 0)::double
from agg_price_band_metrics
union all
select 11, 'agg_user_metrics', count(*), coalesce(sum(total_revenue::decimal(18, 2)), 0)::double
from agg_user_metrics
