-- Distinct rows of the event log.
SELECT DISTINCT process_id, event_datetime, content, process_status, update_date, insert_date FROM process_tracking
