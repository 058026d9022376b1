with busy as (
    select 'category_code' as dimension, category_code as option_value, view_events from agg_category_metrics
    union all
    select 'brand', brand, view_events from agg_brand_metrics
)
select
    dimension,
    option_value,
    row_number() over (partition by dimension order by view_events desc, option_value) as display_order
from busy
where view_events >= 500
qualify dimension <> 'brand' or display_order <= 100
union all
select 'price_band', price_band, band_order + 1 from price_bands
