-- Share of each process's valid time between its first and last event spent blocked.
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
life AS (
    SELECT process_id, min(event_datetime) AS first_at, max(event_datetime) AS last_at
    FROM process_tracking WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL GROUP BY process_id
),
lc AS (
    SELECT l.process_id, greatest(l.first_at, c.cs) AS x0, least(l.last_at, c.ce) AS x1
    FROM life l JOIN cells c ON c.cs < l.last_at AND c.ce > l.first_at
),
valid AS (SELECT process_id, sum(epoch_us(x1) - epoch_us(x0)) AS v FROM lc GROUP BY process_id),
blk AS (
    SELECT lc.process_id, sum(epoch_us(least(lc.x1, b.be)) - epoch_us(greatest(lc.x0, b.bs))) AS bl
    FROM lc JOIN blocks b ON b.process_id = lc.process_id AND b.bs < lc.x1 AND b.be > lc.x0
    GROUP BY lc.process_id
)
SELECT l.process_id, l.first_at, l.last_at, CAST(coalesce(v, 0) AS BIGINT) AS valid_us,
       CAST(coalesce(bl, 0) AS BIGINT) AS blocked_us,
       CASE WHEN coalesce(v, 0) > 0 THEN coalesce(bl, 0) / v END AS share
FROM life l LEFT JOIN valid USING (process_id) LEFT JOIN blk USING (process_id)
