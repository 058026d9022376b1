select
    category_code, view_events, columns('^pct_'),
    round((100 * (view_share - revenue_share))::decimal(38, 10), 2)::double as views_minus_revenue_share_gap,
    overall_conversion_pct
from category_sheet
order by view_share - revenue_share desc, category_code
limit 15
