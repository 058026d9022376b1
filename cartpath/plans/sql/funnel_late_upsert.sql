-- raw_log := log_and_feed
with stored as (
    select
        user_session as stored_session,
        product_id as stored_product,
        [
            min(event_time) filter (event_type = 'view'),
            min(event_time) filter (event_type = 'cart'),
            min(event_time) filter (event_type = 'purchase')
        ] as stored_times,
        min(event_time)::date as previous_event_date
    from store_events
    group by user_session, product_id
)
select
    user_session,
    product_id,
    if(stored_product isnull, 'inserted', 'updated') as change_kind,
    columns('^first_'),
    view_to_cart, cart_to_purchase, view_to_purchase, event_date, previous_event_date
from session_product_funnel
left join stored on user_session is not distinct from stored_session and product_id = stored_product
where [first_view_time, first_cart_time, first_purchase_time] is distinct from stored_times
    or event_date <> previous_event_date
