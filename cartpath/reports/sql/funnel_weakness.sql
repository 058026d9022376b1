with places as (
    select
        category_code, view_to_cart_pct, cart_to_purchase_pct,
        rank() over (order by view_to_cart_rate nulls last) as weakest_at_discovery_rank,
        rank() over (order by cart_to_purchase_rate nulls last) as weakest_at_checkout_rank
    from category_sheet
)
select
    *,
    case
        when weakest_at_discovery_rank <= 10 then 'Discovery-stage friction'
        when weakest_at_checkout_rank <= 10 then 'Checkout-stage friction'
        else 'Not a top-10 outlier'
    end as diagnosis
from places
order by weakest_at_discovery_rank, category_code
limit 15
