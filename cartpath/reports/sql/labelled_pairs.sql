select * replace (ifnull(category_code, 'Uncategorized') as category_code), carted and not cart_to_purchase as abandoned
from session_product_funnel
