select
    product_id, d.category_code, d.brand, first_seen_date, last_seen_date,
    last_seen_date - first_seen_date as days_active,
    purchase_events as total_purchases
from dim_product d
join agg_product_metrics using (product_id)
where purchase_events >= 20
order by purchase_events desc, product_id
limit 25
