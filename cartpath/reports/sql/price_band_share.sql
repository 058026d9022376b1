select
    price_band,
    round((100 * view_events / nullif(sum(view_events) over (), 0))::decimal(38, 10), 2)::double as pct_of_views,
    round((100 * amount / nullif(sum(amount) over (), 0))::decimal(38, 10), 2)::double as pct_of_revenue,
    round((100 * overall_conversion_rate)::decimal(38, 10), 2)::double as overall_conversion_pct
from (select *, round(revenue * 100) as amount from agg_price_band_metrics)
