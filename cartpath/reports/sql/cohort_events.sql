select
    user_id,
    event_type,
    date_trunc('week', event_time)::date as week_start,
    min(week_start) over (partition by user_id) as cohort_week
from raw_log
