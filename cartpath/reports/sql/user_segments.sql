select
    activity_segment,
    count(*) as n_users,
    round((100 * n_users / (select count(*) from agg_user_metrics))::decimal(38, 10), 2)::double as pct_of_users,
    round(avg(total_events)::decimal(38, 10), 1)::double as avg_events_per_user,
    round(avg(total_sessions)::decimal(38, 10), 1)::double as avg_sessions_per_user,
    round((sum(round(total_revenue * 100)) / (100 * n_users))::decimal(38, 10), 2)::double as avg_revenue_per_user,
    sum(round(total_revenue * 100)) / 100 as total_revenue_from_segment
from agg_user_metrics
group by activity_segment
