select
    experiment_id,
    user_id,
    count(distinct arm) as n_arms,
    min(arm) as arm,
    min(assigned_at) as enrolled_at,
    count(*) as n
from experiment_assignments
join experiments using (experiment_id)
where arm <> '' and assigned_at >= starts_at and (ends_at isnull or assigned_at < ends_at)
group by experiment_id, user_id
