with first_carts as (
    select distinct on (user_session, product_id)
        user_session, product_id, user_id, event_time as cart_time, event_time + interval 60 minutes as deadline, price
    from on_time_deliveries
    where event_type = 'cart' and user_session notnull
    order by event_time, user_id, price
)
select *
from first_carts c
anti join on_time_deliveries d
    on d.user_session = c.user_session and d.product_id = c.product_id
    and d.event_type = 'purchase' and d.event_time between cart_time and deadline
