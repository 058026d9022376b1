with waits as (
    select
        category_code,
        (
            select epoch(min(e.event_time) - p.first_cart_time) / 3600
            from raw_log e
            where e.event_type = 'purchase' and e.user_id = p.user_id and e.product_id = p.product_id
                and e.user_session <> p.user_session and e.event_time >= p.first_cart_time
        ) as hours
    from labelled_pairs p
    where abandoned and user_session notnull
)
select
    category_code,
    count(*) as abandoned_pairs,
    count(hours) as recovered_pairs,
    100 * count(hours) / count(*) as recovery_pct,
    favg(hours) as avg_hours_to_recovery
from waits
group by category_code
