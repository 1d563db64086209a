-- Calendar rows that define valid time.
SELECT day_id, valid_range_start_id AS start_hour, valid_range_end AS end_hour FROM valid_ranges
WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
