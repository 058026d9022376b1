with weeks as (
    select
        date_trunc('week', event_time)::date as week_start,
        count(*) filter (event_type = 'view') as n_views,
        count(*) filter (event_type = 'cart') as n_carts,
        count(*) filter (event_type = 'purchase') as n_purchases,
        coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as revenue,
        round((100 * n_purchases / nullif(n_views, 0))::decimal(38, 10), 3)::double as rate
    from fact_events
    group by week_start
)
select
    this.* exclude (rate),
    earlier.revenue as prev_week_revenue,
    round((100 * this.revenue / nullif(earlier.revenue, 0) - 100)::decimal(38, 10), 2)::double
        as revenue_wow_change_pct,
    this.rate as purchase_rate_of_views_pct,
    earlier.rate as prev_purchase_rate_pct
from weeks this
asof left join weeks earlier on this.week_start > earlier.week_start
