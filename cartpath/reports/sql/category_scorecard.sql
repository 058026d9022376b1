select
    category_code, n_products, view_events, overall_conversion_pct, revenue, columns('^pct_'),
    case
        when view_share > 1.5 * revenue_share then 'Traffic-heavy, revenue-light'
        when revenue_share > 1.5 * view_share then 'Revenue-heavy, traffic-light'
        else 'Balanced'
    end as traffic_revenue_profile
from category_sheet
