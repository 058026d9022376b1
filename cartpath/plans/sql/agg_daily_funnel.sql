select
    event_date,
    dayname(event_date) as day_of_week,
    count(*) filter (event_type = 'view') as n_views,
    count(*) filter (event_type = 'cart') as n_carts,
    count(*) filter (event_type = 'purchase') as n_purchases,
    count(distinct user_session) as n_sessions,
    count(distinct user_id) as n_users,
    coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as revenue
from fact_events
group by all
