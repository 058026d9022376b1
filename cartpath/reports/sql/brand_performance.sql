select
    brand, n_products, columns('_events$'),
    round((100 * view_to_cart_rate)::decimal(38, 10), 2)::double as view_to_cart_pct,
    round((100 * cart_to_purchase_rate)::decimal(38, 10), 2)::double as cart_to_purchase_pct,
    round((100 * overall_conversion_rate)::decimal(38, 10), 2)::double as overall_conversion_pct,
    revenue
from agg_brand_metrics
where view_events >= 1000
order by revenue desc, brand
limit 25
