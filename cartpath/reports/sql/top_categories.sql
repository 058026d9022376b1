with entries as (
    select
        *,
        unnest(['revenue', 'views', 'conversion']) as ranking,
        unnest([revenue, view_events, overall_conversion_rate]) as score
    from agg_category_metrics
    where view_events >= 500
)
select
    ranking,
    row_number() over (partition by ranking order by score desc nulls last, category_code) as place,
    category_code, n_products, columns('_events$'), overall_conversion_rate, revenue
from entries
qualify place <= 10
