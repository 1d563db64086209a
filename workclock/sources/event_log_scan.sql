-- The four KPI columns of every log row, values as stored.
SELECT process_id, event_datetime, content, process_status FROM process_tracking
