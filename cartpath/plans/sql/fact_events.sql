select distinct
    event_time,
    event_time::date as event_date,
    hour(event_time)::tinyint as event_hour,
    event_type, product_id, category_id, category_code,
    string_split(category_code, '.')[1] as category_l1,
    nullif(string_split(category_code, '.')[2], '') as category_l2,
    brand, price,
    if(price = 0, 'Free ($0)', ['$0-25', '$25-50', '$50-100', '$100-250', '$250-500', '$500-1000', '$1000+'][
        1 + len([bound for bound in [25, 50, 100, 250, 500, 1000] if price > bound])
    ]) as price_band,
    user_id, user_session
from log_rows
