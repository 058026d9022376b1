with sizes as (
    select unnest([1, 2, 3]) as stage_order, [viewing_sessions, cart_sessions, purchase_sessions] as counts
    from session_stage_counts
)
select
    stage_order,
    ['View', 'Cart', 'Purchase'][stage_order] as stage,
    counts[stage_order] as sessions,
    counts[stage_order - 1] as prev_stage_sessions,
    round((100 * sessions / nullif(counts[1], 0))::decimal(38, 10), 2)::double as pct_of_top_of_funnel,
    round((100 * sessions / nullif(prev_stage_sessions, 0))::decimal(38, 10), 2)::double as pct_of_previous_stage,
    round((100 - 100 * sessions / nullif(prev_stage_sessions, 0))::decimal(38, 10), 2)::double as drop_off_pct
from sizes
