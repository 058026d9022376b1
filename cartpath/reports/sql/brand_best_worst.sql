with entries as (
    select *, unnest(['Top converting', 'Bottom converting']) as grp, unnest([-1, 1]) as direction
    from agg_brand_metrics
    where view_events >= 2000
)
select
    grp, brand, view_events, purchase_events,
    round((100 * overall_conversion_rate)::decimal(38, 10), 2)::double as overall_conversion_pct,
    revenue
from entries
qualify dense_rank() over (partition by grp order by direction * overall_conversion_rate nulls last) <= 10
