SELECT * FROM {{windowed_sales_backfill}}
WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM {{sales_events}})
