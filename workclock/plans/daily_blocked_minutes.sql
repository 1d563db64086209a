-- Valid time covered by blocked periods per calendar day, over all processes.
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
runs AS (SELECT *, sum(new_run) OVER (PARTITION BY process_id ORDER BY rn) AS run_id FROM marked),
blocks AS (
    SELECT process_id, min(t) AS bs, max(t) AS be FROM runs WHERE s = 'BLOCK'
    GROUP BY process_id, run_id HAVING max(rn) < max(last_rn) AND max(t) > min(t)
),
cells AS (
    SELECT DISTINCT day_id, CAST(day_id AS TIMESTAMP) + to_hours(h) AS cs, CAST(day_id AS TIMESTAMP) + to_hours(h + 1) AS ce
    FROM valid_ranges, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
per AS (
    SELECT c.day_id, b.process_id, sum(epoch_us(least(b.be, c.ce)) - epoch_us(greatest(b.bs, c.cs))) AS v
    FROM blocks b JOIN cells c ON b.bs < c.ce AND b.be > c.cs
    GROUP BY ALL
)
SELECT day_id, CAST(sum(v) AS BIGINT) AS blocked_us, count(DISTINCT process_id) AS processes
FROM per WHERE v > 0 GROUP BY day_id
