select
    product_id, category_code, brand, viewing_sessions, overall_conversion_rate, revenue,
    if(
        viewing_sessions >= median(viewing_sessions) over (),
        if(overall_conversion_rate >= median(overall_conversion_rate) over (), 'Star', 'High-traffic underperformer'),
        if(overall_conversion_rate >= median(overall_conversion_rate) over (), 'Hidden gem', 'Low priority')
    ) as quadrant
from agg_product_metrics
where viewing_sessions >= 50
