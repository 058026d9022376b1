select
    cohort_week,
    cohort_users,
    (week_start - cohort_week) // 7 as weeks_since_cohort,
    count(distinct user_id) as purchasing_users,
    round((100 * purchasing_users / cohort_users)::decimal(38, 10), 2)::double as pct_of_cohort_purchasing
from (select *, count(distinct user_id) over (partition by cohort_week) as cohort_users from cohort_events)
where event_type = 'purchase' and weeks_since_cohort <= 8
group by cohort_week, cohort_users, weeks_since_cohort
