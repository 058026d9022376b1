-- raw_log := event_feed
select * from fact_events
