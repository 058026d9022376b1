from store_events union all by name from event_feed
