-- Last event of every run of BLOCK events that has a later event.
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
grp AS (SELECT *, sum(new_run) OVER (PARTITION BY process_id ORDER BY rn) AS run_id FROM marked),
bruns AS (
    SELECT process_id, run_id, min(t) AS first_t, max(t) AS last_t, max(rn) < max(last_rn) AS has_next
    FROM grp WHERE s = 'BLOCK' GROUP BY process_id, run_id
),
starts AS (
    SELECT process_id, first_t AS bs, CAST(row_number() OVER (PARTITION BY process_id ORDER BY run_id) AS INTEGER) AS n
    FROM bruns
),
ends AS (
    SELECT process_id, last_t AS be, CAST(row_number() OVER (PARTITION BY process_id ORDER BY run_id) AS INTEGER) AS n
    FROM bruns WHERE has_next
)
SELECT process_id, be FROM ends
