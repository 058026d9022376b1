select
    product_id, v.category_id, v.category_code,
    string_split(v.category_code, '.')[1] as category_l1,
    nullif(string_split(v.category_code, '.')[2], '') as category_l2,
    v.brand,
    count(v.category_code) > 0 as is_categorized,
    count(v.brand) > 0 as is_branded,
    sum(round(price * 100)) / (100 * count(*)) as avg_price,
    min(price) as min_price,
    max(price) as max_price,
    min(event_time)::date as first_seen_date,
    max(event_time)::date as last_seen_date
from fact_events
join product_variants v using (product_id)
where is_canonical
group by product_id, v.category_id, v.category_code, v.brand
