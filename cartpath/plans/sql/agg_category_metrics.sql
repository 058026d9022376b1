select
    category_code,
    products_of_pairs as n_products,
    view_events, cart_events, purchase_events, viewing_sessions, carting_sessions, purchasing_sessions,
    columns('_rate$'),
    revenue,
    view_events / nullif(sum(view_events) over (), 0) as pct_of_total_views,
    round(revenue * 100) / nullif(sum(round(revenue * 100)) over (), 0) as pct_of_total_revenue
from assortment_figures
where grain = 'category' and category_code notnull
