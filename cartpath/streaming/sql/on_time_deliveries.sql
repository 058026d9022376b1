select * from event_feed where received_at <= event_time + interval 24 hours
