-- Valid minutes per day and before it, for every date of the calendar's span.
WITH ok AS (
    SELECT * FROM valid_ranges
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
cells AS (SELECT DISTINCT day_id, h FROM ok, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)),
days AS (
    SELECT CAST(d AS DATE) AS day_id
    FROM (SELECT min(day_id) AS lo, max(day_id) AS hi FROM ok), generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
),
per AS (SELECT day_id, count(*) * 60 AS m FROM cells GROUP BY day_id)
SELECT d.day_id, CAST(coalesce(m, 0) AS INTEGER) AS valid_minutes,
       CAST(coalesce(sum(coalesce(m, 0)) OVER (ORDER BY d.day_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS BIGINT) AS minutes_before
FROM days d LEFT JOIN per USING (day_id)
