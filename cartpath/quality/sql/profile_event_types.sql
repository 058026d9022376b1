select
    event_type,
    count(*) as n_rows,
    round((100 * n_rows / (select count(*) from raw_log))::decimal(38, 10), 3)::double as pct,
    event_type in ('view', 'cart', 'purchase') as is_expected
from raw_log
group by event_type
