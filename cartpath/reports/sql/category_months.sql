select
    ifnull(category_code, 'Uncategorized') as category_code,
    date_trunc('month', event_time)::date as month,
    count(*) filter (event_type = 'view') as views,
    count(*) filter (event_type = 'purchase') as purchases,
    100 * purchases / views as rate
from fact_events
group by 1, 2
having views >= 500
