select
    product_id, category_id, category_code, brand,
    count(*) as n_events,
    min(event_time) as first_seen,
    max(event_time) as last_seen,
    count(*) over (partition by product_id) as n_variants,
    1 = rank() over (
        partition by product_id order by count(*) desc, category_id, category_code nulls last, brand nulls last
    ) as is_canonical
from fact_events
group by product_id, category_id, category_code, brand
