-- KPI spans whose start milestone is later than their end milestone.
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
)
SELECT s.process_id, k.kpi_name AS kpi, s.reached AS start_at, e.reached AS end_at
FROM kpi_pairs k
JOIN ms s ON s.milestone = k.start_milestone
JOIN ms e ON e.milestone = k.end_milestone AND e.process_id = s.process_id
WHERE s.reached > e.reached
