select * from store_events
