with shelved as (select * from session_product_funnel where user_session notnull and category_code notnull),
losses as (
    select own.product_id, user_session, own.price, rival.product_id as rival_product_id, rival.price as rival_price
    from shelved as own
    join shelved as rival using (user_session, category_code)
    where not own.purchased and rival.first_purchase_time >= own.first_view_time
),
lost as (
    select
        product_id,
        count(distinct user_session) as n_lost,
        count(distinct user_session) filter (rival_price < price) as n_undercut
    from losses
    group by product_id
),
rivals as (
    select product_id, rival_product_id, count(*) as n, avg(price) as avg_own_price, avg(rival_price) as avg_rival_price
    from losses
    group by product_id, rival_product_id
    qualify row_number() over (partition by product_id order by n desc, rival_product_id) = 1
)
select
    product_id,
    viewed_pairs,
    ifnull(n_lost, 0) as lost_pairs,
    ifnull(n_undercut, 0) as lost_to_cheaper,
    rival_product_id,
    ifnull(n, 0) as lost_to_rival,
    avg_own_price,
    avg_rival_price
from (select product_id, count(*) as viewed_pairs from shelved where viewed group by product_id)
left join lost using (product_id)
left join rivals using (product_id)
