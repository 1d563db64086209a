-- Last event of each process in event order (time, then status, then content; NULL first).
WITH ranked AS (
    SELECT process_id, event_datetime, content, process_status,
           row_number() OVER (PARTITION BY process_id
                              ORDER BY event_datetime DESC, process_status DESC NULLS LAST,
                                       content DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY process_id) AS events
    FROM process_tracking
    WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL
)
SELECT process_id, event_datetime AS last_event_at, content, process_status, events
FROM ranked WHERE rn = 1
