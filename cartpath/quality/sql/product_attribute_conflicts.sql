select * from product_variants where n_variants > 1
