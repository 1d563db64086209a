-- Disjoint valid hour ranges per day: islands of the distinct valid hours.
WITH cells AS (
    SELECT DISTINCT day_id, h
    FROM valid_ranges, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
g AS (SELECT day_id, h, h - row_number() OVER (PARTITION BY day_id ORDER BY h) AS island FROM cells)
SELECT day_id, CAST(min(h) AS INTEGER) AS start_hour, CAST(max(h) + 1 AS INTEGER) AS end_hour
FROM g GROUP BY day_id, island
