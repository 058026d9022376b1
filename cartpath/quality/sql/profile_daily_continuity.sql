with calendar as (
    select unnest(generate_series(min(event_time)::date, max(event_time)::date, interval 1 day))::date as event_date
    from raw_log
)
select event_date, count(event_time) as n_rows, n_rows = 0 as is_gap
from calendar
left join raw_log on event_time::date = event_date
group by event_date
