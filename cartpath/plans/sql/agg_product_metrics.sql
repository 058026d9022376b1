select
    product_id, p.category_code, p.brand, avg_price, view_events, cart_events, purchase_events,
    columns('_(?:sessions|rate)$'),
    revenue
from dim_product p
join assortment_figures using (product_id)
