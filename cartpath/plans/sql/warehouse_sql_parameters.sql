select
    run_no,
    product_id,
    count(*) as n_pairs,
    count(*) filter (viewed) as viewed_pairs,
    count(*) filter (view_to_purchase) as converted_pairs,
    min(price) as min_price,
    max(price) as max_price
from session_product_funnel, (values (1), (2), (3), (4)) as runs (run_no)
where [
    category_code = 'gadgets.handsets' and event_date between '2019-10-01' and '2019-10-31',
    category_code = 'gadgets.handsets' and event_date >= '2019-11-01',
    true,
    category_code = 'x'' OR ''1''=''1'
][run_no]
group by run_no, product_id
