-- Traffic and conversion of every product, category, brand and price band; `grain` says which a row is about.
select
    case 0
        when grouping(product_id) then 'product'
        when grouping(category_code) then 'category'
        when grouping(brand) then 'brand'
        else 'band'
    end as grain,
    product_id, category_code, brand, price_band,
    count(distinct product_id) filter (event_type notnull) as products_of_events,
    count(distinct product_id) filter (viewed notnull) as products_of_pairs,
    count(*) filter (event_type = 'view') as view_events,
    count(*) filter (event_type = 'cart') as cart_events,
    count(*) filter (event_type = 'purchase') as purchase_events,
    count(*) filter (viewed) as viewing_sessions,
    count(*) filter (carted) as carting_sessions,
    count(*) filter (purchased) as purchasing_sessions,
    count(*) filter (view_to_cart) as view_to_cart_sessions,
    count(*) filter (cart_to_purchase) as cart_to_purchase_sessions,
    count(*) filter (view_to_purchase) as view_to_purchase_sessions,
    view_to_cart_sessions / nullif(viewing_sessions, 0) as view_to_cart_rate,
    cart_to_purchase_sessions / nullif(carting_sessions, 0) as cart_to_purchase_rate,
    view_to_purchase_sessions / nullif(viewing_sessions, 0) as overall_conversion_rate,
    coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as revenue
from (from fact_events union all by name from session_product_funnel)
group by grouping sets (product_id, category_code, brand, price_band)
