select
    recency_score, frequency_score, monetary_score,
    recency_score + frequency_score + monetary_score as rfm_total,
    count(*) as n_users,
    round((sum(round(spent * 100)) / (100 * count(*)))::decimal(38, 10), 2)::double as avg_monetary_value
from rfm_scores
group by all
order by rfm_total desc, recency_score desc, frequency_score desc
limit 30
