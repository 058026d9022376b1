with logged as (select experiment_id, count(*) as n_logged from experiment_assignments group by all),
usable as (
    select
        experiment_id,
        sum(n)::bigint as n_usable,
        count(*) filter (n_arms > 1) as conflicted,
        count(*) filter (n_arms = 1) as enrolled,
        count(*) filter (n_arms = 1 and arm = 'control') as controls
    from experiment_subjects
    group by all
)
select
    experiment_id,
    ifnull(n_logged, 0) as n_rows,
    n_rows - ifnull(n_usable, 0) as unusable_rows,
    ifnull(conflicted, 0) as conflicted_users,
    ifnull(enrolled, 0) as enrolled_users,
    ifnull(controls, 0) as control_users,
    case when enrolled > 0 and control_share > 0 and control_share < 1 then
        (controls - enrolled * control_share) / sqrt(enrolled * control_share * (1 - control_share))
    end as split_z
from experiments
full join logged using (experiment_id)
left join usable using (experiment_id)
