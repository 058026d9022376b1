-- raw_log := on_time_deliveries
select
    date_trunc('hour', event_time) as hour_start,
    count(*) filter (event_type = 'view') as views,
    count(*) filter (event_type = 'cart') as carts,
    count(*) filter (event_type = 'purchase') as purchases,
    coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as revenue,
    count(feed_id) as late_rows
from (
    from fact_events
    union all by name
    select feed_id, event_time from event_feed anti join on_time_deliveries using (feed_id)
)
group by hour_start
