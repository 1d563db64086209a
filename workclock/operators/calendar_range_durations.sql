-- Each valid calendar row as timestamp bounds with its length in microseconds.
SELECT day_id, CAST(day_id AS TIMESTAMP) + to_hours(valid_range_start_id) AS rs,
       CAST(day_id AS TIMESTAMP) + to_hours(valid_range_end) AS re,
       CAST(valid_range_end - valid_range_start_id AS BIGINT) * 3600000000 AS range_us
FROM valid_ranges
WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
