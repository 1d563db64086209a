-- Valid time from the earlier end of each KPI span to the close of its range, unless both ends share it.
WITH ev AS (SELECT * FROM process_tracking WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL),
ms AS (
    SELECT e.process_id, r.milestone, min(e.event_datetime) AS reached
    FROM ev e JOIN milestone_rules r ON e.content = r.content AND e.process_status = r.process_status
    GROUP BY ALL
),
spans AS (
    SELECT s.process_id, k.kpi_name AS kpi, least(s.reached, e.reached) AS a, greatest(s.reached, e.reached) AS b
    FROM kpi_pairs k JOIN ms s ON s.milestone = k.start_milestone
    JOIN ms e ON e.milestone = k.end_milestone AND e.process_id = s.process_id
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
edges AS (
    SELECT s.*, ra.rs AS a_rs, ra.re AS a_re, rb.rs AS b_rs, rb.re AS b_re,
           coalesce(ra.rs = rb.rs, false) AS same
    FROM spans s
    LEFT JOIN merged ra ON ra.rs <= s.a AND s.a < ra.re
    LEFT JOIN merged rb ON rb.rs <= s.b AND s.b < rb.re
)
SELECT process_id, kpi, a, b,
       CASE WHEN a_re IS NOT NULL AND NOT same THEN epoch_us(a_re) - epoch_us(a) ELSE 0 END AS head_us
FROM edges
