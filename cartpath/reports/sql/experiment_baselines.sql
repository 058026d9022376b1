with spending as (
    select
        user_session,
        product_id,
        coalesce(sum(price::decimal(18, 2)) filter (event_type = 'purchase'), 0)::double as spent
    from fact_events
    group by all
),
whole_sessions as (
    select user_session, count(*) = 1 as bounced, count(distinct product_id) filter (event_type = 'view') as depth
    from fact_events
    group by user_session
),
guardrails as (
    select category_code, avg(bounced::int) as bounce_rate, avg(depth) as avg_session_depth
    from (select distinct category_code, user_session from labelled_pairs)
    join whole_sessions using (user_session)
    group by category_code
),
goals as (
    select
        category_code,
        avg(view_to_purchase::int) filter (viewed) as view_to_purchase_rate,
        avg(cart_to_purchase::int) filter (carted) as cart_to_purchase_rate,
        avg(epoch(first_purchase_time - first_cart_time)) filter (cart_to_purchase) as avg_seconds_to_purchase,
        count(distinct user_session) as n_sessions,
        fsum(spent) / n_sessions as revenue_per_session
    from labelled_pairs
    join spending using (user_session, product_id)
    group by category_code
)
select * from goals join guardrails using (category_code)
