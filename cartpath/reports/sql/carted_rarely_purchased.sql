select
    product_id, category_code, brand, avg_price,
    carting_sessions, cart_to_purchase_sessions, cart_to_purchase_pct, cart_abandonment_pct
from product_sheet
where carting_sessions >= 100
order by cart_to_purchase_rate, carting_sessions desc, product_id
limit 30
