-- Per day, the most processes blocked at one instant and the earliest such instant.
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
days AS (
    SELECT b.*, CAST(d AS TIMESTAMP) AS d0
    FROM blocks b, generate_series(CAST(b.bs AS DATE), CAST(b.be - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY) AS g(d)
),
pieces AS (SELECT d0, greatest(bs, d0) AS lo, least(be, d0 + INTERVAL 1 DAY) AS hi FROM days),
deltas AS (
    SELECT d0, t, sum(x) AS x FROM (
        SELECT d0, lo AS t, 1 AS x FROM pieces UNION ALL SELECT d0, hi AS t, -1 AS x FROM pieces
    ) GROUP BY d0, t
),
levels AS (SELECT d0, t, sum(x) OVER (PARTITION BY d0 ORDER BY t) AS n FROM deltas),
inday AS (SELECT * FROM levels WHERE t < d0 + INTERVAL 1 DAY)
SELECT CAST(d0 AS DATE) AS day_id, max(n) AS peak, arg_min(t, (-n, t)) AS peak_at
FROM inday GROUP BY d0
