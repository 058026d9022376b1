select category_code, october.rate as october_rate, november.rate as november_rate
from category_months october
join category_months november using (category_code)
where october.month = date '2019-10-01' and november.month = date '2019-11-01'
