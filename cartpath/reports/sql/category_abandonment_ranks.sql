select
    category_code,
    count(first_cart_time) as carting_session_products,
    count(*) filter (abandoned) as abandoned_session_products,
    round((100 * avg(abandoned::int) filter (carted))::decimal(38, 10), 2)::double as cart_abandonment_pct,
    rank() over (order by abandoned_session_products / carting_session_products desc) as abandonment_rank
from labelled_pairs
group by category_code
having carting_session_products >= 500
