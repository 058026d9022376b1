-- Every event of the log or the feed, with whether the log has it and how often the feed delivered it.
select
    event_time, event_type, product_id, category_id, price, user_id, user_session,
    ifnull(category_code, '') as code_text,
    ifnull(brand, '') as brand_text,
    event_time::date as event_date,
    bool_or(feed_id isnull) as was_stored,
    count(feed_id) as n_deliveries
from log_and_feed
group by all
