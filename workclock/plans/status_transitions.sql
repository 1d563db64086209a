-- Consecutive status pairs over all processes in event order.
WITH ord AS (
    SELECT process_id, process_status AS s,
           lag(process_status) OVER w AS prev_s, lag(1) OVER w AS has_prev
    FROM process_tracking
    WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL
    WINDOW w AS (PARTITION BY process_id ORDER BY event_datetime, process_status NULLS FIRST, content NULLS FIRST)
)
SELECT prev_s AS from_status, s AS to_status, count(*) AS transitions, count(DISTINCT process_id) AS processes
FROM ord WHERE has_prev IS NOT NULL
GROUP BY ALL
