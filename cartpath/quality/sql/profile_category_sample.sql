select distinct category_code from log_rows where category_code notnull order by category_code limit 20
