with browsed as (
    select
        category_code,
        count(*) as session_product_rows,
        count(distinct user_session) as distinct_sessions,
        session_product_rows / nullif(distinct_sessions, 0) as depth,
        avg(view_to_purchase::int) filter (viewed) as rate
    from labelled_pairs
    group by category_code
    having count(first_view_time) >= 1000
)
select
    * exclude (depth, rate),
    round(depth::decimal(38, 10), 2)::double as avg_products_viewed_per_session,
    round((100 * rate)::decimal(38, 10), 2)::double as overall_conversion_pct
from browsed
order by depth desc nulls last, category_code
limit 20
