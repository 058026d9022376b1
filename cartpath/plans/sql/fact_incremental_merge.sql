select
    event_date,
    count(*) filter (was_stored) as rows_before,
    sum(n_deliveries)::bigint as rows_offered,
    count(*) filter (not was_stored) as rows_inserted,
    count(*) as rows_after,
    count(distinct user_session) as n_sessions,
    count(distinct user_id) as n_users,
    coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as revenue
from merged_events
group by event_date
