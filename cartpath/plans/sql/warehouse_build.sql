-- raw_log := csv_ingest
select * from table_totals
