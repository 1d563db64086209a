-- Valid, blocked and closed time of the KPI spans running on each day.
WITH ord AS (
    SELECT process_id, event_datetime AS t, process_status AS s,
           row_number() OVER (PARTITION BY process_id
                              ORDER BY event_datetime, process_status NULLS FIRST, content NULLS FIRST) AS rn
    FROM process_tracking WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL
),
marked AS (
    SELECT *, rn - row_number() OVER (PARTITION BY process_id, s ORDER BY rn) AS run_id,
           max(rn) OVER (PARTITION BY process_id) AS last_rn
    FROM ord
),
blocks AS (
    SELECT process_id, min(t) AS bs, max(t) AS be FROM marked WHERE s = 'BLOCK'
    GROUP BY process_id, run_id HAVING max(rn) < max(last_rn) AND max(t) > min(t)
),
reached AS (
    SELECT e.process_id, r.milestone, min(e.event_datetime) AS at
    FROM process_tracking e JOIN milestone_rules r ON e.content = r.content AND e.process_status = r.process_status
    WHERE e.process_id IS NOT NULL AND e.event_datetime IS NOT NULL GROUP BY ALL
),
parts AS (
    SELECT s.process_id, p.kpi_name AS kpi, CAST(d AS DATE) AS day_id,
           greatest(least(s.at, e.at), d) AS lo, least(greatest(s.at, e.at), d + INTERVAL 1 DAY) AS hi
    FROM kpi_pairs p JOIN reached s ON s.milestone = p.start_milestone
    JOIN reached e ON e.milestone = p.end_milestone AND e.process_id = s.process_id,
    unnest(generate_series(date_trunc('day', least(s.at, e.at)), greatest(s.at, e.at), INTERVAL 1 DAY)) AS u(d)
    WHERE s.at <> e.at
),
cells AS (
    SELECT DISTINCT day_id, CAST(day_id AS TIMESTAMP) + to_hours(h) AS cs, CAST(day_id AS TIMESTAMP) + to_hours(h + 1) AS ce
    FROM valid_ranges, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
open AS (
    SELECT p.process_id, p.kpi, p.day_id, greatest(p.lo, c.cs) AS x0, least(p.hi, c.ce) AS x1
    FROM parts p JOIN cells c ON c.day_id = p.day_id AND c.cs < p.hi AND c.ce > p.lo
),
gross AS (SELECT kpi, day_id, sum(epoch_us(x1) - epoch_us(x0)) AS us FROM open GROUP BY ALL),
lost AS (
    SELECT o.kpi, o.day_id, sum(epoch_us(least(o.x1, b.be)) - epoch_us(greatest(o.x0, b.bs))) AS us
    FROM open o JOIN blocks b ON b.process_id = o.process_id AND b.bs < o.x1 AND b.be > o.x0 GROUP BY ALL
),
running AS (
    SELECT kpi, day_id, count(*) AS spans, sum(epoch_us(hi) - epoch_us(lo)) AS us FROM parts WHERE lo < hi GROUP BY ALL
)
SELECT r.day_id, r.kpi, r.spans, CAST(coalesce(g.us, 0) - coalesce(l.us, 0) AS BIGINT) AS valid_us,
       CAST(coalesce(l.us, 0) AS BIGINT) AS blocked_us, CAST(r.us - coalesce(g.us, 0) AS BIGINT) AS closed_us
FROM running r LEFT JOIN gross g USING (kpi, day_id) LEFT JOIN lost l USING (kpi, day_id)
