-- raw_log := log_and_feed
select * from table_totals
