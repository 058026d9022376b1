with depths as (
    select count(*) as depth, max(purchased::int) as bought
    from session_product_funnel
    where viewed
    group by user_session
)
select
    ['1 product', '2-3 products', '4-6 products', '7-10 products', '11+ products'][
        len([start for start in [1, 2, 4, 7, 11] if depth >= start])
    ] as session_depth_bucket,
    count(*) as n_sessions,
    round((100 * avg(bought))::decimal(38, 10), 2)::double as purchase_rate_pct
from depths
group by session_depth_bucket
