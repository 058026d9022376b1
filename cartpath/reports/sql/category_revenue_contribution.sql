with contributions as (
    select
        *,
        rank() over best_first as revenue_rank,
        sum(round(revenue * 100)) over best_first / nullif(sum(round(revenue * 100)) over (), 0) as cumulative
    from agg_category_metrics
    window best_first as (order by revenue desc)
)
select
    revenue_rank, category_code, revenue,
    round((100 * pct_of_total_revenue)::decimal(38, 10), 2)::double as pct_of_total_revenue,
    round((100 * cumulative)::decimal(38, 10), 2)::double as cumulative_revenue_pct
from contributions
