select
    count(*) as total_rows,
    min(event_time) as min_event_time,
    max(event_time) as max_event_time,
    count(distinct user_id) as distinct_users,
    count(distinct user_session) as distinct_sessions,
    count(distinct product_id) as distinct_products,
    count(distinct category_id) as distinct_category_ids,
    count(distinct category_code) as distinct_category_codes,
    count(distinct brand) as distinct_brands,
    count(distinct event_type) as distinct_event_types,
    count(*) - count(category_code) as null_category_code,
    count(*) - count(brand) as null_brand,
    count(*) - (select count(*) from (select distinct * exclude (category_code) from log_rows)) as duplicate_rows,
    min(price) as min_price,
    max(price) as max_price,
    favg(price) as avg_price,
    count(*) filter (price < 0) as negative_price_rows,
    count(*) filter (price = 0) as zero_price_rows,
    (select count(*) from session_summary where n_distinct_users > 1) as sessions_with_multiple_users,
    count(distinct event_time::date) as n_days,
    (select min(n_rows) from profile_daily_continuity where not is_gap) as min_events_per_day,
    (select max(n_rows) from profile_daily_continuity) as max_events_per_day
from log_rows
