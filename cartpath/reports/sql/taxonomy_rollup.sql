select
    (2 - grouping(category_l1) - grouping(category_l2))::int as tree_level,
    category_l1,
    category_l2,
    count(*) filter (event_type = 'view') as n_views,
    count(*) filter (event_type = 'cart') as n_carts,
    count(*) filter (event_type = 'purchase') as n_purchases,
    coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as revenue,
    count(distinct user_id) as n_users,
    count(distinct product_id) as n_products
from (select * replace (ifnull(category_l1, 'Uncategorized') as category_l1) from fact_events)
group by rollup (category_l1, category_l2)
