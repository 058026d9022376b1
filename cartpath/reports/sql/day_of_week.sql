with weekdays as (
    select
        dayname(event_time) as day_of_week,
        count(distinct event_date) as n_days,
        count(*) filter (event_type = 'view') as views,
        count(*) filter (event_type = 'cart') as carts,
        count(*) filter (event_type = 'purchase') as purchases,
        sum(if(event_type = 'purchase', round(price * 100), 0)) as cents
    from fact_events
    group by all
)
select
    day_of_week,
    round(views / n_days) as avg_views,
    round(carts / n_days) as avg_carts,
    round(purchases / n_days) as avg_purchases,
    round(cents / n_days) / 100 as avg_revenue,
    round((100 * purchases / nullif(views, 0))::decimal(38, 10), 3)::double as avg_purchase_rate_of_views_pct
from weekdays
