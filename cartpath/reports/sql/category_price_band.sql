select
    category_code,
    price_band,
    viewed_pairs as viewing_session_products,
    round((100 * converted_pairs / viewed_pairs)::decimal(38, 10), 2)::double as overall_conversion_pct
from category_band_cells
where viewed_pairs >= 200
