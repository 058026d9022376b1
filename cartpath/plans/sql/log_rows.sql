select
    event_time, event_type, product_id, category_id,
    if(category_code <> '', category_code, null) as category_code,
    if(brand <> '', brand, null) as brand,
    price, user_id, user_session
from raw_log
