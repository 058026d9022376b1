select
    user_session, product_id, user_id, category_id, category_code, brand, price,
    if(price = 0, 'Free ($0)', ['$0-25', '$25-50', '$50-100', '$100-250', '$250-500', '$500-1000', '$1000+'][
        1 + len([bound for bound in [25, 50, 100, 250, 500, 1000] if price > bound])
    ]) as price_band,
    columns('^first_'),
    first_view_time notnull as viewed,
    first_cart_time notnull as carted,
    first_purchase_time notnull as purchased,
    (first_view_time <= first_cart_time) is true as view_to_cart,
    (first_cart_time <= first_purchase_time) is true as cart_to_purchase,
    (first_view_time <= first_purchase_time) is true as view_to_purchase,
    purchased and not carted as purchased_without_cart,
    event_date
from pair_beginnings
