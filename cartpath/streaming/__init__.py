"""Structured Streaming jobs that incrementally update stored tables from the live feed.

Events can arrive or be redelivered weeks late, and client clocks can run ahead. A watermark would drop or
duplicate such events depending on micro-batch boundaries, so none is used. Instead, tables are partitioned by
day and each micro-batch reads only the affected partitions. For tables partitioned by the start date of a
session or session-product pair, Spark's state store tracks that date in one small row per key.
"""
