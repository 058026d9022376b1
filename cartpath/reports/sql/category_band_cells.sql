select category_code, price_band, count(*) as viewed_pairs, count(*) filter (view_to_purchase) as converted_pairs
from labelled_pairs
where viewed
group by all
