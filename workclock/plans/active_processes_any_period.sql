-- For each first day, every process's first activity from then on; a range counts those that lie within it.
WITH active AS (
    SELECT DISTINCT process_id, event_datetime::DATE AS day FROM process_tracking WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL
), days AS (
    SELECT DISTINCT day FROM active
), firsts AS (
    SELECT f.day AS from_day, process_id, min(a.day) AS first_day FROM days f JOIN active a ON a.day >= f.day GROUP BY ALL
), daily AS (
    SELECT from_day, first_day, count(*) AS n FROM firsts GROUP BY ALL
)
SELECT from_day, t.day AS to_day, sum(n)::BIGINT AS processes FROM daily JOIN days t ON t.day >= first_day GROUP BY ALL
