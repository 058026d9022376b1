select
    * exclude (revenue),
    round((100 * n_purchases / nullif(n_carts, 0))::decimal(38, 10), 2)::double as daily_cart_to_purchase_pct,
    revenue,
    round((avg(n_purchases) over last_seven)::decimal(38, 10), 1)::double as purchases_7d_rolling_avg,
    round(avg(round(revenue * 100)) over last_seven) / 100 as revenue_7d_rolling_avg
from agg_daily_funnel
window last_seven as (order by event_date rows 6 preceding)
