select
    filter_id,
    count(first_view_time) as viewing_sessions,
    count(*) filter (view_to_cart) as cart_sessions,
    count(*) filter (view_to_purchase) as purchase_sessions,
    100 * avg(view_to_cart::int) filter (viewed) as view_to_cart_pct,
    100 * avg(cart_to_purchase::int) filter (carted) as cart_to_purchase_pct,
    100 * avg(view_to_purchase::int) filter (viewed) as overall_conversion_pct
from funnel_filters f
left join session_product_funnel p
    on ifnull(f.category_code, '') in ('', p.category_code)
    and ifnull(f.brand, '') in ('', p.brand)
    and ifnull(f.price_band, '') in ('', p.price_band)
    and event_date between ifnull(start_date, event_date) and ifnull(end_date, event_date)
group by filter_id
