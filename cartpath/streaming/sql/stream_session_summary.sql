-- raw_log := event_feed
select * exclude (n_distinct_users, has_view, has_cart, has_purchase, session_date) from session_summary
