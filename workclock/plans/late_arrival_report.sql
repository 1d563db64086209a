-- Rows, rows arriving over an hour late, and the largest arrival lag per event day.
SELECT CAST(event_datetime AS DATE) AS day_id, count(*) AS log_rows,
       count(*) FILTER (WHERE epoch_us(insert_date) - epoch_us(event_datetime) > 3600000000) AS late_rows,
       max(epoch_us(insert_date) - epoch_us(event_datetime)) AS max_lag_us
FROM process_tracking
WHERE event_datetime IS NOT NULL AND insert_date IS NOT NULL
GROUP BY ALL
