with sums (table_name, n_rows, v, c, p, amount) as (
    select 'session_summary', count(*), sum(n_views), sum(n_carts), sum(n_purchases), fsum(revenue)
    from session_summary
    union all
    select 'agg_daily_funnel', count(*), sum(n_views), sum(n_carts), sum(n_purchases), fsum(revenue)
    from agg_daily_funnel
    union all
    select 'agg_product_metrics', count(*), sum(view_events), sum(cart_events), sum(purchase_events), fsum(revenue)
    from agg_product_metrics
    union all
    select 'agg_category_metrics', count(*), sum(view_events), sum(cart_events), sum(purchase_events), fsum(revenue)
    from agg_category_metrics
    union all
    select 'agg_brand_metrics', count(*), sum(view_events), sum(cart_events), sum(purchase_events), fsum(revenue)
    from agg_brand_metrics
    union all
    select 'agg_price_band_metrics', count(*), sum(view_events), sum(cart_events), sum(purchase_events), fsum(revenue)
    from agg_price_band_metrics
    union all
    select 'agg_user_metrics', count(*), sum(total_views), sum(total_carts), sum(total_purchases), fsum(total_revenue)
    from agg_user_metrics
),
everything as (
    select nullif(count(*), 0) as all_views from fact_events where event_type = 'view'
)
select
    table_name,
    n_rows,
    ifnull(v, 0)::bigint as views,
    ifnull(c, 0)::bigint as carts,
    ifnull(p, 0)::bigint as purchases,
    round(ifnull(amount, 0), 2) as revenue,
    100 * (all_views - ifnull(v, 0)) / all_views as excluded_views_pct
from sums, everything
