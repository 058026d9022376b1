select * from category_abandonment_ranks order by abandonment_rank, category_code limit 20
