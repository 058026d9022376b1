select
    count(first_view_time) as viewing_session_products,
    count(*) filter (view_to_cart) as view_to_cart_session_products,
    count(*) filter (cart_to_purchase) as cart_to_purchase_session_products,
    count(*) filter (view_to_purchase) as view_to_purchase_session_products,
    round((100 * avg(view_to_cart::int) filter (viewed))::decimal(38, 10), 2)::double as view_to_cart_pct,
    round((100 * avg(cart_to_purchase::int) filter (carted))::decimal(38, 10), 2)::double as cart_to_purchase_pct,
    round((100 * avg(view_to_purchase::int) filter (viewed))::decimal(38, 10), 2)::double as overall_conversion_pct
from session_product_funnel
