select
    category_code,
    count(*) as viewed_pairs,
    count(*) filter (view_to_purchase) as converted_pairs,
    fsum(band_rate) as expected_conversions,
    converted_pairs / nullif(expected_conversions, 0) as conversion_index
from (select *, avg(view_to_purchase::int) over (partition by price_band) as band_rate from labelled_pairs where viewed)
group by category_code
