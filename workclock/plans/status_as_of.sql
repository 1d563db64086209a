-- Status of every process at the middle of the log's time range: its last event at or before it.
WITH bounds AS (SELECT min(event_datetime) AS lo, max(event_datetime) AS hi FROM process_tracking),
cut AS (
    SELECT p.* FROM process_tracking p, bounds
    WHERE p.process_id IS NOT NULL
      AND p.event_datetime <= bounds.lo + to_microseconds((epoch_us(bounds.hi) - epoch_us(bounds.lo)) // 2)
),
ranked AS (
    SELECT process_id, process_status, event_datetime,
           row_number() OVER (PARTITION BY process_id
                              ORDER BY event_datetime DESC, process_status DESC NULLS LAST,
                                       content DESC NULLS LAST) AS rn
    FROM cut
)
SELECT process_id, process_status, event_datetime AS since FROM ranked WHERE rn = 1
