-- The fields of every line without their quotes, empty ones as null; null for a line with a stray quote.
select
    file_name,
    line_text,
    line_id = min(line_id) over (partition by file_name) as is_header,
    case when regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^,"]*))+') then [
        nullif(if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:]), '')
        for field in regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,"]*)')
    ] end as fields
from export_lines
