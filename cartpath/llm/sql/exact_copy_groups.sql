with squeezed as (
    select
        doc_id,
        length(ifnull(text, '')) as n_chars,
        regexp_replace(ifnull(text, ''), '[ \x09-\x0D]', '', 'g') as rest
    from documents
)
select
    doc_id,
    first(doc_id) over by_precedence as keep_id,
    count(*) over (partition by rest) as group_size,
    row_number() over by_precedence = 1 as kept,
    sha256(rest) as text_sha256
from squeezed
window by_precedence as (partition by rest order by n_chars desc, doc_id)
