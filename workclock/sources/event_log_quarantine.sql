-- Every log row with the reason it cannot be used, or NULL when accepted.
SELECT *, CASE WHEN process_id IS NULL THEN 'null_process_id'
               WHEN event_datetime IS NULL THEN 'null_event_datetime' END AS reason
FROM process_tracking
