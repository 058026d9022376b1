with buyers as (
    select is_repeat_purchaser, count(*) as n, sum(round(total_revenue * 100)) as cents, sum(total_purchases) as bought
    from agg_user_metrics
    where total_purchases > 0
    group by all
)
select
    is_repeat_purchaser,
    n as n_purchasers,
    round((100 * n / sum(n) over ())::decimal(38, 10), 2)::double as pct_of_purchasers,
    cents / 100 as total_revenue,
    round((100 * cents / nullif(sum(cents) over (), 0))::decimal(38, 10), 2)::double as pct_of_purchaser_revenue,
    round((bought / n)::decimal(38, 10), 2)::double as avg_purchase_events
from buyers
