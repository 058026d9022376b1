select
    user_session,
    first(e.user_id order by event_time desc, e.user_id desc) as user_id,
    count(distinct e.user_id) as n_distinct_users,
    n_distinct_users = 1 as is_valid_session,
    min(event_time) as session_start,
    max(event_time) as session_end,
    epoch(session_end - session_start) as session_duration_s,
    count(*) as n_events,
    count(*) filter (event_type = 'view') as n_views,
    count(*) filter (event_type = 'cart') as n_carts,
    count(*) filter (event_type = 'purchase') as n_purchases,
    n_views > 0 as has_view,
    n_carts > 0 as has_cart,
    n_purchases > 0 as has_purchase,
    coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as revenue,
    min(event_date) as session_date
from fact_events e
group by user_session
