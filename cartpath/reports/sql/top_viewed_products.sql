select product_id, category_code, brand, view_events, purchase_events, overall_conversion_pct, revenue
from product_sheet
order by view_events desc, product_id
limit 25
