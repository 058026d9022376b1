select * exclude (line_text, has_shape, is_accepted) from export_verdicts where is_accepted
