select
    product_id, category_code, brand, avg_price, viewing_sessions, purchasing_sessions, overall_conversion_pct, revenue
from product_sheet
where viewing_sessions >= 200
qualify row_number() over (order by viewing_sessions desc, product_id desc) <= count(*) over () // 4
    and rank() over (order by overall_conversion_rate) - 1 <= (count(*) over () - 1) / 4
order by viewing_sessions desc, product_id
limit 30
