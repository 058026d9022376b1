with recursive visits as (
    select distinct user_session, user_id from raw_log where user_session notnull
),
links as (
    select distinct a.user_id, b.user_id as partner
    from visits a
    join visits b on a.user_session = b.user_session and a.user_id <> b.user_id
),
reachable as (
    select user_id, partner from links
    union
    select r.user_id, l.partner from reachable r join links l on l.user_id = r.partner
),
members as (
    select user_id, min(partner) as group_id, count(*) as group_size from reachable group by user_id
),
sharing as (
    select group_id, count(*) as shared_sessions
    from session_summary
    join members using (user_id)
    where user_session notnull and n_distinct_users > 1
    group by group_id
),
spending as (
    select group_id, coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as group_revenue
    from fact_events
    join members using (user_id)
    group by group_id
)
select * from members join sharing using (group_id) join spending using (group_id)
