with counts (column_name, ordinal, data_type, n_rows, n_values, distinct_values) as (
    select 'event_time', 1, 'timestamp_ntz', count(*), count(event_time), count(distinct event_time) from log_rows
    union all
    select 'event_type', 2, 'string', count(*), count(event_type), count(distinct event_type) from log_rows
    union all
    select 'product_id', 3, 'bigint', count(*), count(product_id), count(distinct product_id) from log_rows
    union all
    select 'category_id', 4, 'bigint', count(*), count(category_id), count(distinct category_id) from log_rows
    union all
    select 'category_code', 5, 'string', count(*), count(category_code), count(distinct category_code) from log_rows
    union all
    select 'brand', 6, 'string', count(*), count(brand), count(distinct brand) from log_rows
    union all
    select 'price', 7, 'double', count(*), count(price), count(distinct price) from log_rows
    union all
    select 'user_id', 8, 'bigint', count(*), count(user_id), count(distinct user_id) from log_rows
    union all
    select 'user_session', 9, 'string', count(*), count(user_session), count(distinct user_session) from log_rows
)
select
    column_name, ordinal, data_type,
    n_rows - n_values as null_rows,
    round((100 * null_rows / nullif(n_rows, 0))::decimal(38, 10), 4)::double as null_pct,
    distinct_values
from counts
