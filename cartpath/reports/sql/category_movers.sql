select
    category_code,
    round(october_rate::decimal(38, 10), 3)::double as oct_conversion_pct,
    round(november_rate::decimal(38, 10), 3)::double as nov_conversion_pct,
    round((november_rate - october_rate)::decimal(38, 10), 3)::double as conversion_pct_change
from category_month_changes
order by abs(november_rate - october_rate) desc, category_code
limit 20
