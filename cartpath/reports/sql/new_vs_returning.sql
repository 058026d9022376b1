select
    week_start,
    count(distinct user_id) filter (week_start = cohort_week) as new_users,
    count(distinct user_id) - new_users as returning_users
from cohort_events
group by week_start
