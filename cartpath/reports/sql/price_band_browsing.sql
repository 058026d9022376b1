with depths as (
    select user_session, count(*) as depth from session_product_funnel where viewed group by all
),
browsing as (
    select price_band, count(*) as n_sessions, avg(depth) as avg_session_depth, avg(in_band) as avg_products_in_band
    from (select price_band, user_session, count(*) as in_band from session_product_funnel where viewed group by all)
    join depths using (user_session)
    group by price_band
),
carts as (
    select price_band, 100 * avg(abandoned::int) filter (carted) as cart_abandonment_pct
    from labelled_pairs
    where user_session notnull
    group by price_band
)
select price_band, ifnull(n_sessions, 0) as n_sessions, avg_session_depth, avg_products_in_band, cart_abandonment_pct
from carts
left join browsing using (price_band)
