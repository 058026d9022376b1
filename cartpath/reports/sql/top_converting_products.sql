select
    product_id, category_code, brand, avg_price, viewing_sessions, purchasing_sessions, overall_conversion_pct, revenue
from product_sheet
where viewing_sessions >= 200
order by overall_conversion_rate desc, product_id
limit 25
