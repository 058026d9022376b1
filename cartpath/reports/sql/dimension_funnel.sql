with named as (
    select distinct
        unnest(['category_code', 'brand', 'price_band']) as dimension,
        unnest([category_code, brand, price_band]) as dimension_value
    from funnel_filters
),
described as (
    select
        *,
        unnest(['category_code', 'brand', 'price_band']) as dimension,
        unnest([category_code, brand, price_band]) as dimension_value
    from session_product_funnel
)
select
    dimension,
    dimension_value,
    count(first_view_time) as viewing_sessions,
    sum(view_to_cart::int) filter (viewed)::bigint as cart_sessions,
    sum(view_to_purchase::int) filter (viewed)::bigint as purchase_sessions,
    100 * avg(view_to_cart::int) filter (viewed) as view_to_cart_pct,
    100 * avg(cart_to_purchase::int) filter (carted) as cart_to_purchase_pct,
    100 * avg(view_to_purchase::int) filter (viewed) as overall_conversion_pct
from named
left join described using (dimension, dimension_value)
where dimension_value <> ''
group by dimension, dimension_value
