with purchases as (
    select
        user_session, user_id, ifnull(category_code, 'Uncategorized') as category_code, price::decimal(18, 2) as price
    from fact_events
    where event_type = 'purchase' and user_session notnull
),
whole as (select user_session, user_id, sum(price) as order_value, count(*) as items from purchases group by all),
parts as (select user_session, user_id, category_code, sum(price) as own_value from purchases group by all)
select
    category_code,
    count(*) as n_orders,
    avg(order_value) as avg_order_value,
    avg(items) as avg_items_per_order,
    100 * sum(own_value)::double / nullif(sum(order_value), 0)::double as own_share_of_order_pct
from parts
join whole using (user_session, user_id)
group by category_code
