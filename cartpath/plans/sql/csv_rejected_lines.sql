select file_name, line_text, if(has_shape, 'bad_value', 'wrong_shape') as reason, count(*) as n_lines
from export_verdicts
where not is_accepted
group by all
