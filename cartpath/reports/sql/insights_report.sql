with bands as (
    select price_band, band_order, 100 * overall_conversion_rate as pct from agg_price_band_metrics where pct notnull
),
findings (section, place, kind, subject, metric_1, metric_2, metric_3) as (
    select
        1, row_number() over (order by view_share - revenue_share desc, category_code),
        'share_gap', category_code, pct_of_total_views, pct_of_total_revenue, overall_conversion_pct
    from category_sheet
    union all
    select
        2, row_number() over (order by abandonment_rank, category_code),
        'abandonment', category_code, cart_abandonment_pct, carting_session_products, null
    from category_abandonment_ranks
    union all
    select 3, row_number() over (order by pct desc, band_order), 'best_band', price_band, pct, null, null from bands
    union all
    select 4, row_number() over (order by pct, band_order), 'worst_band', price_band, pct, null, null from bands
    union all
    select
        5, row_number() over (order by viewing_sessions desc, product_id),
        'listing_review', product_id::varchar, viewing_sessions, overall_conversion_pct, least(count(*) over (), 5)
    from high_view_low_conversion_products
)
select (row_number() over (order by section, place))::int as insight_no, * exclude (section, place)
from findings
where place <= if(section <= 2, 3, 1)
