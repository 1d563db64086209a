-- Event days with no valid calendar hour.
WITH ok AS (
    SELECT DISTINCT day_id FROM valid_ranges
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
)
SELECT CAST(event_datetime AS DATE) AS day_id, count(*) AS events
FROM process_tracking
WHERE event_datetime IS NOT NULL AND CAST(event_datetime AS DATE) NOT IN (SELECT day_id FROM ok)
GROUP BY ALL
