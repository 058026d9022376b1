select * from agg_category_metrics where view_events >= 500
