select
    brand,
    products_of_pairs as n_products,
    view_events, cart_events, purchase_events, viewing_sessions,
    columns('_rate$'),
    revenue
from assortment_figures
where grain = 'brand' and brand notnull
