select
    columns('_sessions$'),
    round(session_view_to_cart_pct::decimal(38, 10), 2)::double as view_to_cart_pct,
    round(session_cart_to_purchase_pct::decimal(38, 10), 2)::double as cart_to_purchase_pct,
    round(session_overall_conversion_pct::decimal(38, 10), 2)::double as overall_conversion_pct
from session_stage_counts
