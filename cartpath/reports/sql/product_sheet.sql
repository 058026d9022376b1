-- The product rollup with the labels, percentages and rounding that lists show.
select
    * replace (
        ifnull(category_code, 'Uncategorized') as category_code,
        ifnull(brand, 'Unknown') as brand,
        round(avg_price::decimal(38, 10), 2)::double as avg_price
    ),
    round((100 * overall_conversion_rate)::decimal(38, 10), 2)::double as overall_conversion_pct,
    round((100 * cart_to_purchase_rate)::decimal(38, 10), 2)::double as cart_to_purchase_pct,
    round((100 - 100 * cart_to_purchase_rate)::decimal(38, 10), 2)::double as cart_abandonment_pct
from agg_product_metrics
