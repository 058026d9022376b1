with entries as (
    select
        *,
        unnest(['views', 'purchases', 'revenue', 'conversion']) as ranking,
        unnest([view_events, purchase_events, revenue, overall_conversion_rate]) as score
    from agg_product_metrics
)
select
    ranking,
    row_number() over (partition by ranking order by score desc, product_id) as place,
    product_id, category_code, brand, avg_price, columns('_events$'), viewing_sessions, overall_conversion_rate, revenue
from entries
where ranking <> 'conversion' or viewing_sessions >= 200
qualify place <= 25
