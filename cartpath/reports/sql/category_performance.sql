select category_code, n_products, columns('_events$'), columns('_pct$'), revenue, columns('^pct_') from category_sheet
