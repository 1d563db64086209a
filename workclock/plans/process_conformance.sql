-- Replays each process's steps one by one; kept[q + 1] is the most steps kept that end in milestone q (0: none).
WITH RECURSIVE milestones AS (
    SELECT *, row_number() OVER (ORDER BY milestone) AS step FROM milestone_rules
), steps AS (
    SELECT process_id, step, row_number() OVER (PARTITION BY process_id ORDER BY event_datetime, step) AS n
    FROM (SELECT DISTINCT process_id, event_datetime, step FROM process_tracking JOIN milestones USING (content, process_status)
          WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL)
), replay AS (
    SELECT process_id, 0::BIGINT AS n, [0, NULL, NULL, NULL, NULL, NULL, NULL]::BIGINT[] AS kept
    FROM (SELECT DISTINCT process_id FROM process_tracking WHERE process_id IS NOT NULL)
    UNION ALL
    SELECT process_id, s.n, list_concat(kept[1:step], [greatest(kept[step + 1], list_max(kept[1:step]) + 1)], kept[step + 2:7])
    FROM replay r JOIN steps s USING (process_id) WHERE s.n = r.n + 1
), ends AS (
    SELECT process_id, n AS steps, kept, unnest(range(0, 7)) AS last
    FROM replay QUALIFY row_number() OVER (PARTITION BY process_id ORDER BY n DESC) = 1
), best AS (
    SELECT process_id, steps, min(row(steps + last - 2 * kept[last + 1], steps - kept[last + 1], last - kept[last + 1])) AS b
    FROM ends WHERE kept[last + 1] IS NOT NULL GROUP BY ALL
)
SELECT process_id, steps, b[2] AS misplaced, b[3]::INT AS skipped, b[1] AS departures FROM best
