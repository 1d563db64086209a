-- One profile row per process.
WITH ord AS (
    SELECT process_id, event_datetime AS t, process_status AS s,
           row_number() OVER (PARTITION BY process_id
                              ORDER BY event_datetime, process_status NULLS FIRST, content NULLS FIRST) AS rn
    FROM process_tracking WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN rn > 1 AND s IS NOT DISTINCT FROM lag(s) OVER (PARTITION BY process_id ORDER BY rn)
                   THEN 0 ELSE 1 END AS new_run,
           max(rn) OVER (PARTITION BY process_id) AS last_rn
    FROM ord
),
runs AS (SELECT *, sum(new_run) OVER (PARTITION BY process_id ORDER BY rn) AS run_id FROM marked),
blocks AS (
    SELECT process_id, min(t) AS bs, max(t) AS be FROM runs WHERE s = 'BLOCK'
    GROUP BY process_id, run_id HAVING max(rn) < max(last_rn) AND max(t) > min(t)
),
cells AS (
    SELECT DISTINCT day_id, CAST(day_id AS TIMESTAMP) + to_hours(h) AS cs, CAST(day_id AS TIMESTAMP) + to_hours(h + 1) AS ce
    FROM valid_ranges, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
ms AS (
    SELECT e.process_id, count(DISTINCT r.milestone) AS n
    FROM process_tracking e JOIN milestone_rules r ON e.content = r.content AND e.process_status = r.process_status
    WHERE e.process_id IS NOT NULL AND e.event_datetime IS NOT NULL GROUP BY e.process_id
),
bl AS (SELECT process_id, count(*) AS n, sum(epoch_us(be) - epoch_us(bs)) AS us FROM blocks GROUP BY process_id),
base AS (
    SELECT process_id, min(event_datetime) AS first_at, max(event_datetime) AS last_at, count(*) AS events
    FROM process_tracking WHERE process_id IS NOT NULL GROUP BY process_id
)
SELECT b.process_id, b.first_at, b.last_at, b.events, CAST(coalesce(bl.n, 0) AS INTEGER) AS blocks,
       CAST(coalesce(bl.us, 0) AS BIGINT) AS blocked_us, CAST(coalesce(ms.n, 0) AS INTEGER) AS milestones
FROM base b LEFT JOIN bl USING (process_id) LEFT JOIN ms USING (process_id)
