select
    event_hour,
    count(*) filter (event_type = 'view') as views,
    count(*) filter (event_type = 'cart') as carts,
    count(*) filter (event_type = 'purchase') as purchases,
    round((100 * purchases / nullif(views, 0))::decimal(38, 10), 3)::double as purchase_rate_of_views_pct,
    rank() over (order by views desc) as traffic_rank
from fact_events
group by event_hour
