-- Blocked periods: runs of two or more consecutive BLOCK events followed by a later event.
WITH ord AS (
    SELECT process_id, event_datetime AS t, process_status AS s,
           row_number() OVER (PARTITION BY process_id
                              ORDER BY event_datetime, process_status NULLS FIRST, content NULLS FIRST) AS rn
    FROM process_tracking WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN rn > 1 AND s IS NOT DISTINCT FROM lag(s) OVER (PARTITION BY process_id ORDER BY rn)
                   THEN 0 ELSE 1 END AS new_run,
           max(rn) OVER (PARTITION BY process_id) AS last_rn
    FROM ord
),
runs AS (SELECT *, sum(new_run) OVER (PARTITION BY process_id ORDER BY rn) AS run_id FROM marked)
SELECT process_id, min(t) AS block_start, max(t) AS block_end,
       epoch_us(max(t)) - epoch_us(min(t)) AS block_us
FROM runs
WHERE s = 'BLOCK'
GROUP BY process_id, run_id
HAVING max(rn) < max(last_rn) AND max(t) > min(t)
