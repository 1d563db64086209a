-- Each valid calendar row as timestamp bounds; hour 24 is the next midnight.
SELECT day_id, CAST(day_id AS TIMESTAMP) + to_hours(valid_range_start_id) AS rs,
       CAST(day_id AS TIMESTAMP) + to_hours(valid_range_end) AS re
FROM valid_ranges
WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
