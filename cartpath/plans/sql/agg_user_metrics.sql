select
    user_id,
    min(event_time)::date as first_seen_date,
    max(event_time)::date as last_seen_date,
    count(distinct event_date) as active_days,
    count(distinct [user_session]) as total_sessions,
    count(*) as total_events,
    count(*) filter (event_type = 'view') as total_views,
    count(*) filter (event_type = 'cart') as total_carts,
    count(*) filter (event_type = 'purchase') as total_purchases,
    coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as total_revenue,
    total_purchases > 0 as is_purchaser,
    count(distinct event_date) filter (event_type = 'purchase') > 1 as is_repeat_purchaser,
    case
        when is_repeat_purchaser then 'Repeat buyer'
        when is_purchaser then 'One-time buyer'
        when total_carts > 0 then 'Cart, no purchase'
        else 'Viewer only'
    end as activity_segment
from fact_events
group by user_id
