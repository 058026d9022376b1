select
    price_decile,
    round(min(avg_price)::decimal(38, 10), 2)::double as min_price_in_decile,
    round(max(avg_price)::decimal(38, 10), 2)::double as max_price_in_decile,
    count(*) as n_products,
    round((100 * favg(overall_conversion_rate))::decimal(38, 10), 2)::double as avg_conversion_pct
from (
    select *, ntile(10) over (order by avg_price, product_id) as price_decile
    from agg_product_metrics
    where viewing_sessions >= 50
)
group by all
