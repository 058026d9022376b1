select * from agg_brand_metrics where view_events >= 500 order by revenue desc, brand limit 30
