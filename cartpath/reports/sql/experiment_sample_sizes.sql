-- For a lift of 5%. The constant is the sum of the normal quantiles at 0.975 and 0.8.
with outcomes as (
    select category_code, user_id, user_session, 'view_to_purchase' as metric, view_to_purchase as converted
    from labelled_pairs
    where viewed
    union all
    select category_code, user_id, user_session, 'cart_to_purchase', cart_to_purchase from labelled_pairs where carted
),
per_user as (
    select
        category_code,
        metric,
        count(*) as trials,
        count(*) filter (converted) as successes,
        sum(successes) over same_metric / sum(trials) over same_metric as rate
    from outcomes
    where user_session notnull
    group by category_code, metric, user_id
    window same_metric as (partition by category_code, metric)
)
select
    category_code,
    metric,
    count(*) as n_users,
    rate as baseline_rate,
    stddev_samp(successes - rate * trials) / avg(trials) / sqrt(n_users) as standard_error,
    standard_error ** 2 / nullif(rate * (1 - rate) / sum(trials), 0) as design_effect,
    ceil(2 * n_users * (2.801585218112968 * standard_error / nullif(0.05 * rate, 0)) ** 2)::bigint as users_per_arm,
    n_users >= 100 as is_reliable
from per_user
group by category_code, metric, rate
