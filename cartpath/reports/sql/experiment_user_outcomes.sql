with enrolled as (
    select experiment_id, user_id, arm, enrolled_at, ends_at, ifnull(category_code, '') as scope
    from experiment_subjects
    join experiments using (experiment_id)
    where n_arms = 1
),
their_pairs as (
    select
        experiment_id,
        user_id,
        user_session,
        scope = '' or scope = first(category_code order by event_time, category_code) filter (category_code notnull)
            as in_scope,
        min(event_time) filter (event_type = 'view') as viewed_at,
        min(event_time) filter (event_type = 'cart') as carted_at,
        min(event_time) filter (event_type = 'purchase') as bought_at,
        sum(price::decimal(18, 2)) filter (event_type = 'purchase') as spent,
        sum(count(*)) over visit as session_events,
        bool_or(in_scope) over visit as session_counts
    from enrolled
    join fact_events using (user_id)
    where user_session notnull and event_time >= enrolled_at and (ends_at isnull or event_time < ends_at)
    group by experiment_id, user_id, scope, user_session, product_id
    window visit as (partition by experiment_id, user_id, user_session)
)
select
    experiment_id,
    user_id,
    arm,
    count(viewed_at) filter (in_scope) as viewed_pairs,
    count(carted_at) filter (in_scope) as carted_pairs,
    count(*) filter (in_scope and carted_at >= viewed_at) as view_to_cart_pairs,
    count(*) filter (in_scope and bought_at >= carted_at) as cart_to_purchase_pairs,
    count(*) filter (in_scope and bought_at >= viewed_at) as view_to_purchase_pairs,
    ifnull(sum(epoch_us(bought_at) - epoch_us(carted_at)) filter (in_scope and bought_at >= carted_at), 0) / 1e6
        as seconds_to_purchase,
    ifnull(sum(spent) filter (in_scope), 0)::double as revenue,
    count(distinct user_session) filter (in_scope) as n_sessions,
    count(distinct user_session) filter (in_scope and bought_at notnull) as n_orders,
    count(*) filter (in_scope and session_events = 1) as bounces,
    count(viewed_at) filter (session_counts) as products_viewed
from enrolled
left join their_pairs using (experiment_id, user_id)
group by experiment_id, user_id, arm
