-- Processes started but not finished at the middle of the log's time range, with their working minutes
-- open, counted over valid calendar hours and outside blocked runs of the events up to that instant.
WITH bounds AS (SELECT min(event_datetime) AS lo, max(event_datetime) AS hi FROM process_tracking),
cutoff AS (SELECT lo + to_microseconds((epoch_us(hi) - epoch_us(lo)) // 2) AS t FROM bounds),
cut AS (
    SELECT p.* FROM process_tracking p, cutoff
    WHERE p.process_id IS NOT NULL AND p.event_datetime IS NOT NULL AND p.event_datetime <= cutoff.t
),
ms AS (
    SELECT e.process_id,
           min(CASE WHEN e.content = 'ACTION_2' AND e.process_status = 'STATUS_1' THEN e.event_datetime END) AS t0,
           min(CASE WHEN e.content = 'ACTION_4' AND e.process_status = 'STATUS_6' THEN e.event_datetime END) AS t5
    FROM cut e GROUP BY e.process_id
),
open_ AS (SELECT process_id, t0 FROM ms WHERE t0 IS NOT NULL AND t5 IS NULL),
ord AS (
    SELECT process_id, event_datetime AS t, process_status AS s, content,
           row_number() OVER (PARTITION BY process_id
                              ORDER BY event_datetime, process_status NULLS FIRST, content NULLS FIRST) AS rn
    FROM cut
),
last_status AS (
    SELECT process_id, (array_agg(s ORDER BY rn DESC))[1] AS last_status FROM ord GROUP BY process_id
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
    SELECT DISTINCT CAST(day_id AS TIMESTAMP) + to_hours(h) AS cs, CAST(day_id AS TIMESTAMP) + to_hours(h + 1) AS ce
    FROM valid_ranges, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
sc AS (
    SELECT o.process_id, greatest(o.t0, c.cs) AS x0, least(cutoff.t, c.ce) AS x1
    FROM open_ o, cutoff, cells c WHERE c.cs < cutoff.t AND c.ce > o.t0
),
gross AS (SELECT process_id, sum(epoch_us(x1) - epoch_us(x0)) AS g FROM sc GROUP BY process_id),
blk AS (
    SELECT sc.process_id, sum(epoch_us(least(sc.x1, b.be)) - epoch_us(greatest(sc.x0, b.bs))) AS bl
    FROM sc JOIN blocks b ON b.process_id = sc.process_id AND b.bs < sc.x1 AND b.be > sc.x0
    GROUP BY sc.process_id
)
SELECT o.process_id, o.t0, ls.last_status,
       CAST((coalesce(g, 0) - coalesce(bl, 0) + 30000000) // 60000000 AS INTEGER) AS age_minutes
FROM open_ o LEFT JOIN last_status ls USING (process_id)
LEFT JOIN gross USING (process_id) LEFT JOIN blk USING (process_id)
