select
    * exclude (rate),
    round(rate::decimal(38, 10), 3)::double as conversion_pct,
    lag(conversion_pct) over (partition by category_code order by month) as prev_month_conversion_pct,
    round(conversion_pct - prev_month_conversion_pct, 3) as conversion_pct_change
from category_months
