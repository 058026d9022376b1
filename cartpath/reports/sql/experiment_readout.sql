with terms as (
    select experiment_id, arm, metric, role, y, x, sum(y) over line / nullif(sum(x) over line, 0) as estimate
    from experiment_user_outcomes
    join experiments using (experiment_id),
    (
        values
            ('ranking', 'view_to_purchase', 'primary', view_to_purchase_pairs::double, viewed_pairs),
            ('ranking', 'view_to_cart', 'secondary', view_to_cart_pairs, viewed_pairs),
            ('ranking', 'revenue_per_session', 'secondary', revenue, n_sessions),
            ('ranking', 'bounce_rate', 'guardrail', bounces, n_sessions),
            ('ranking', 'session_depth', 'guardrail', products_viewed, n_sessions),
            ('checkout', 'cart_to_purchase', 'primary', cart_to_purchase_pairs, carted_pairs),
            ('checkout', 'order_value', 'secondary', revenue, n_orders),
            ('checkout', 'time_to_purchase', 'secondary', seconds_to_purchase, cart_to_purchase_pairs),
            ('checkout', 'view_to_purchase', 'guardrail', view_to_purchase_pairs, viewed_pairs)
    ) as metrics (of_kind, metric, role, y, x)
    where kind = of_kind
    window line as (partition by experiment_id, arm, metric)
),
arms as (
    select
        experiment_id,
        arm,
        metric,
        role,
        count(*) as n_users,
        estimate,
        case when count(*) filter (x > 0) >= 2 then
            sqrt(n_users / (n_users - 1) * sum((y - estimate * x) ** 2)) / sum(x)
        end as std_error
    from terms
    group by experiment_id, arm, metric, role, estimate
)
select
    arms.*,
    arms.estimate - control.estimate as difference,
    difference - 1.96 * sqrt(arms.std_error ** 2 + control.std_error ** 2) as ci_low,
    difference + 1.96 * sqrt(arms.std_error ** 2 + control.std_error ** 2) as ci_high
from arms
left join arms as control
    on (control.experiment_id, control.metric, control.arm) = (arms.experiment_id, arms.metric, 'control')
    and arms.arm <> 'control'
