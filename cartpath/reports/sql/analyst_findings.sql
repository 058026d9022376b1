with findings (finding, subject, value_1, value_2, value_3) as (
    (
        select 'worst_dropoff', stage, drop_off_pct, sessions, null
        from funnel_stages order by ifnull(drop_off_pct, 0) desc, stage_order limit 1
    ) union all (
        select 'last_week_change', week_start::varchar, columns('_pct$')
        from weekly_trend order by week_start desc limit 1
    ) union all (
        select 'top_mover', category_code, columns('_pct')
        from category_movers join category_month_changes using (category_code)
        order by abs(november_rate - october_rate) desc, category_code limit 1
    ) union all (
        select 'top_brand', brand, revenue, overall_conversion_rate, view_events
        from agg_brand_metrics where view_events >= 500 order by revenue desc, brand limit 1
    ) union all (
        select 'top_category', category_code, revenue, overall_conversion_rate, view_events
        from agg_category_metrics where view_events >= 500 order by revenue desc, category_code limit 1
    )
)
select * from findings
