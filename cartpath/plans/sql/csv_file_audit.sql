select
    file_name,
    count(has_shape) as n_lines,
    count(*) filter (is_accepted) as n_accepted,
    count(*) filter (not has_shape) as n_wrong_shape,
    count(*) filter (has_shape and not is_accepted) as n_bad_value
from (select distinct file_name from export_lines)
left join export_verdicts using (file_name)
group by rollup (file_name)
