select
    user_session,
    product_id,
    first(user_id order by event_time, user_id) as user_id,
    first(category_id order by event_time, category_id) as category_id,
    first(category_code order by category_code is null, event_time, category_code) as category_code,
    first(brand order by brand is null, event_time, brand) as brand,
    first(price order by event_time, price) as price,
    min(event_time) filter (event_type = 'view') as first_view_time,
    min(event_time) filter (event_type = 'cart') as first_cart_time,
    min(event_time) filter (event_type = 'purchase') as first_purchase_time,
    min(event_date) as event_date
from fact_events
group by user_session, product_id
