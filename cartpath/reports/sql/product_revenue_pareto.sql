with sellers as (
    select
        row_number() over best_first as revenue_rank,
        product_id,
        revenue,
        100 * sum(round(revenue * 100)) over best_first / sum(round(revenue * 100)) over () as cumulative
    from agg_product_metrics
    where revenue > 0
    window best_first as (order by revenue desc, product_id)
)
select * exclude (cumulative), round(cumulative::decimal(38, 10), 2)::double as cumulative_revenue_pct
from sellers
where revenue_rank <= 500
