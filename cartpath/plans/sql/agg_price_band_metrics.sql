select
    price_band,
    band_order,
    products_of_events as n_products,
    view_events, cart_events, purchase_events, viewing_sessions, carting_sessions,
    columns('_rate$'),
    1 - cart_to_purchase_rate as cart_abandonment_rate,
    revenue
from assortment_figures
join price_bands using (price_band)
