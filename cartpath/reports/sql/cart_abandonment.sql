select
    count(first_cart_time) as carting_session_products,
    count(*) filter (abandoned) as abandoned_session_products,
    round((100 * avg(abandoned::int) filter (carted))::decimal(38, 10), 2)::double as cart_abandonment_pct
from labelled_pairs
