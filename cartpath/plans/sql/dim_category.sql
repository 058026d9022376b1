select
    category_code,
    any_value(category_l1) as category_l1,
    any_value(category_l2) as category_l2,
    count(*) as n_products,
    count(distinct brand) as n_brands
from dim_product
where is_categorized
group by category_code
