-- One row per event (process, time, content, status): the copy with the greatest insert_date, then update_date.
WITH ok AS (SELECT * FROM process_tracking WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY process_id, event_datetime, content, process_status
        ORDER BY insert_date DESC NULLS LAST, update_date DESC NULLS LAST) AS rn
    FROM ok
)
SELECT process_id, event_datetime, content, process_status, update_date, insert_date FROM ranked WHERE rn = 1
