with texts as (
    select
        file_name,
        l.line_text,
        (len(l.fields) = len(h.fields)) is true as has_shape,
        l.fields[list_position(h.fields, 'event_time')] as event_time,
        l.fields[list_position(h.fields, 'event_type')] as event_type,
        l.fields[list_position(h.fields, 'product_id')] as product_id,
        l.fields[list_position(h.fields, 'category_id')] as category_id,
        l.fields[list_position(h.fields, 'category_code')] as category_code,
        l.fields[list_position(h.fields, 'brand')] as brand,
        l.fields[list_position(h.fields, 'price')] as price,
        l.fields[list_position(h.fields, 'user_id')] as user_id,
        l.fields[list_position(h.fields, 'user_session')] as user_session
    from export_fields l
    join export_fields h using (file_name)
    where h.is_header and not l.is_header and l.line_text <> ''
),
typed as (
    select * replace (
        try_strptime(
            regexp_extract(event_time, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC$'), '%Y-%m-%d %H:%M:%S UTC'
        ) as event_time,
        try_cast(regexp_extract(product_id, '^[+-]?\d+$') as bigint) as product_id,
        try_cast(regexp_extract(category_id, '^[+-]?\d+$') as bigint) as category_id,
        try_cast(regexp_extract(price, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') as double) as price,
        try_cast(regexp_extract(user_id, '^[+-]?\d+$') as bigint) as user_id
    )
    from texts
)
select
    *,
    has_shape and isfinite(price) is true and event_time notnull and event_type notnull
        and product_id notnull and category_id notnull and user_id notnull as is_accepted
from typed
