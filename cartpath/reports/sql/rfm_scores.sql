select
    user_id,
    max(event_date) as last_purchase_date,
    count(distinct event_date) as purchase_days,
    sum(round(price * 100)) / 100 as spent,
    ntile(5) over (order by last_purchase_date, user_id) as recency_score,
    ntile(5) over (order by purchase_days, user_id) as frequency_score,
    ntile(5) over (order by spent, user_id) as monetary_score
from fact_events
where event_type = 'purchase'
group by user_id
