-- raw_log := log_and_feed
with earlier as (
    select
        user_id,
        count(*) filter (not was_stored) as new_events,
        count(distinct event_date) filter (was_stored and event_type = 'purchase') as purchase_days,
        case
            when purchase_days > 1 then 'Repeat buyer'
            when purchase_days = 1 then 'One-time buyer'
            when bool_or(was_stored and event_type = 'cart') then 'Cart, no purchase'
            when bool_or(was_stored) then 'Viewer only'
        end as previous_segment
    from merged_events
    group by user_id
)
select
    user_id, new_events, first_seen_date, last_seen_date, active_days, total_sessions, total_events, total_revenue,
    previous_segment, activity_segment
from agg_user_metrics
join earlier using (user_id)
where new_events > 0
