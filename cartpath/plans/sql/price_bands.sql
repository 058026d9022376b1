select
    unnest(['Free ($0)', '$0-25', '$25-50', '$50-100', '$100-250', '$250-500', '$500-1000', '$1000+']) as price_band,
    unnest(range(8))::int as band_order
