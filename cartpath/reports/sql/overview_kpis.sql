with traffic as (
    select
        count(distinct user_id) as total_users,
        count(distinct user_session) as total_sessions,
        count(*) filter (event_type = 'view') as total_views,
        count(*) filter (event_type = 'cart') as total_carts,
        count(*) filter (event_type = 'purchase') as total_purchases,
        coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as total_revenue,
        min(event_time)::date as start_date,
        max(event_time)::date as end_date
    from fact_events
)
select
    traffic.*,
    viewing_sessions, cart_sessions, purchase_sessions,
    carting_session_products as carting_sp,
    abandoned_session_products as abandoned_sp,
    columns('^session_'),
    100 * abandoned_sp / nullif(carting_sp, 0) as cart_abandonment_pct
from traffic
positional join session_stage_counts
positional join cart_abandonment
