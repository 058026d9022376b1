with progress as (
    select case when not has_view then 0 when not has_cart then 1 when not has_purchase then 2 else 3 end as stage
    from session_summary
    where n_distinct_users = 1
)
select
    count(*) filter (stage >= 1) as viewing_sessions,
    count(*) filter (stage >= 2) as cart_sessions,
    count(*) filter (stage >= 3) as purchase_sessions,
    100 * cart_sessions / nullif(viewing_sessions, 0) as session_view_to_cart_pct,
    100 * purchase_sessions / nullif(cart_sessions, 0) as session_cart_to_purchase_pct,
    100 * purchase_sessions / nullif(viewing_sessions, 0) as session_overall_conversion_pct
from progress
