select
    engagement_decile,
    count(*) as n_users,
    min(total_events) as min_events,
    max(total_events) as max_events,
    round(avg(total_events)::decimal(38, 10), 1)::double as avg_events,
    round((100 * avg(is_purchaser::int))::decimal(38, 10), 2)::double as pct_who_purchased,
    sum(round(total_revenue * 100)) / 100 as total_revenue
from (select *, ntile(10) over (order by total_events, user_id) as engagement_decile from agg_user_metrics)
group by all
