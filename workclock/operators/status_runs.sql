-- Runs of equal status per process, numbered in event order, ending at the next event.
WITH ord AS (
    SELECT process_id, event_datetime AS t, process_status AS s,
           row_number() OVER (PARTITION BY process_id
                              ORDER BY event_datetime, process_status NULLS FIRST, content NULLS FIRST) AS rn
    FROM process_tracking WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN rn > 1 AND s IS NOT DISTINCT FROM lag(s) OVER (PARTITION BY process_id ORDER BY rn)
                   THEN 0 ELSE 1 END AS new_run,
           lead(t) OVER (PARTITION BY process_id ORDER BY rn) AS next_t
    FROM ord
),
runs AS (SELECT *, sum(new_run) OVER (PARTITION BY process_id ORDER BY rn) AS run_no FROM marked)
SELECT process_id, CAST(run_no AS INTEGER) AS run_no, min(s) AS process_status, min(t) AS run_start,
       (array_agg(next_t ORDER BY rn DESC))[1] AS run_end, CAST(count(*) AS INTEGER) AS events
FROM runs
GROUP BY process_id, run_no
