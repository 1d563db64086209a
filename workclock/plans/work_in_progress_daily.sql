-- Processes open at the end of each day from the first to the last T0 date.
WITH ev AS (SELECT * FROM process_tracking WHERE process_id IS NOT NULL),
ms AS (
    SELECT e.process_id, r.milestone, min(e.event_datetime) AS reached
    FROM ev e JOIN milestone_rules r ON e.content = r.content AND e.process_status = r.process_status
    WHERE e.event_datetime IS NOT NULL
    GROUP BY ALL
),
cells AS (
    SELECT DISTINCT day_id, h
    FROM valid_ranges, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
isl AS (SELECT day_id, h, h - row_number() OVER (PARTITION BY day_id ORDER BY h) AS g FROM cells),
merged AS (
    SELECT CAST(day_id AS TIMESTAMP) + to_hours(min(h)) AS rs, CAST(day_id AS TIMESTAMP) + to_hours(max(h) + 1) AS re
    FROM isl GROUP BY day_id, g
),
piv AS (
    SELECT process_id, max(CASE WHEN milestone = 'T0' THEN reached END) AS t0,
           max(CASE WHEN milestone = 'T5' THEN reached END) AS t5
    FROM ms GROUP BY process_id
),
days AS (
    SELECT CAST(d AS DATE) AS day_id
    FROM (SELECT min(CAST(t0 AS DATE)) AS lo, max(CAST(t0 AS DATE)) AS hi FROM piv WHERE t0 IS NOT NULL),
         generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
)
SELECT d.day_id, count(p.process_id) AS open_processes
FROM days d LEFT JOIN piv p
  ON p.t0 < CAST(d.day_id AS TIMESTAMP) + INTERVAL 1 DAY
 AND (p.t5 IS NULL OR p.t5 >= CAST(d.day_id AS TIMESTAMP) + INTERVAL 1 DAY)
GROUP BY d.day_id
