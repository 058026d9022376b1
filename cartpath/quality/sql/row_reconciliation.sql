select
    (select count(*) from raw_log) as raw_rows,
    count(*) as fact_rows,
    (select count(*) from raw_log) - count(*) as duplicates_removed,
    (select count(*) from session_summary) as n_sessions,
    (select count(*) from session_summary where n_distinct_users > 1) as invalid_sessions,
    (select count(*) from session_product_funnel) as n_pairs,
    (select count(*) from session_product_funnel where purchased and not carted) as purchased_without_cart,
    count(*) - count(category_code) as uncategorized_events,
    count(*) - count(brand) as unbranded_events,
    count(*) filter (price = 0) as zero_price_events
from fact_events
