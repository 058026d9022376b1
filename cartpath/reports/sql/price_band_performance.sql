select
    price_band, n_products, columns('_events$'),
    round((100 * view_to_cart_rate)::decimal(38, 10), 2)::double as view_to_cart_pct,
    round((100 * cart_to_purchase_rate)::decimal(38, 10), 2)::double as cart_to_purchase_pct,
    round((100 * overall_conversion_rate)::decimal(38, 10), 2)::double as overall_conversion_pct,
    round((100 * cart_abandonment_rate)::decimal(38, 10), 2)::double as cart_abandonment_pct,
    revenue
from agg_price_band_metrics
