-- raw_log := event_feed
select
    event_date,
    count(*) as n_pairs,
    count(*) filter (viewed) as viewed_pairs,
    count(*) filter (carted) as carted_pairs,
    count(*) filter (purchased) as purchased_pairs,
    count(*) filter (view_to_cart) as view_to_cart_pairs,
    count(*) filter (cart_to_purchase) as cart_to_purchase_pairs,
    count(*) filter (view_to_purchase) as view_to_purchase_pairs
from session_product_funnel
group by event_date
