with cells as (
    select
        date_trunc('week', event_date)::date as week_start,
        if(date_trunc('week', first_seen_date) = date_trunc('week', event_date), 'new', 'returning') as tenure,
        count(*) as viewed_pairs,
        count(*) filter (view_to_purchase) as converted_pairs
    from session_product_funnel
    join agg_user_metrics using (user_id)
    where viewed
    group by all
)
select
    *,
    100 * converted_pairs / viewed_pairs as conversion_pct,
    100 * viewed_pairs / sum(viewed_pairs) over (partition by week_start) as pct_of_week_views
from cells
