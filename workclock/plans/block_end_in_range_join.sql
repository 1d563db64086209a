-- Blocked periods ending strictly inside each interior range; ranges without one keep a NULL row.
WITH ev AS (SELECT * FROM process_tracking WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL),
ms AS (
    SELECT e.process_id, r.milestone, min(e.event_datetime) AS reached
    FROM ev e JOIN milestone_rules r ON e.content = r.content AND e.process_status = r.process_status
    GROUP BY ALL
),
spans AS (
    SELECT s.process_id, k.kpi_name AS kpi, least(s.reached, e.reached) AS a, greatest(s.reached, e.reached) AS b
    FROM kpi_pairs k JOIN ms s ON s.milestone = k.start_milestone
    JOIN ms e ON e.milestone = k.end_milestone AND e.process_id = s.process_id
),
cells AS (
    SELECT DISTINCT day_id, h, CAST(day_id AS TIMESTAMP) + to_hours(h) AS cs, CAST(day_id AS TIMESTAMP) + to_hours(h + 1) AS ce
    FROM valid_ranges, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
isl AS (SELECT day_id, h, h - row_number() OVER (PARTITION BY day_id ORDER BY h) AS g FROM cells),
merged AS (
    SELECT CAST(day_id AS TIMESTAMP) + to_hours(min(h)) AS rs, CAST(day_id AS TIMESTAMP) + to_hours(max(h) + 1) AS re
    FROM isl GROUP BY day_id, g
),
edges AS (
    SELECT s.*, ra.rs AS a_rs, ra.re AS a_re, rb.rs AS b_rs, rb.re AS b_re, coalesce(ra.rs = rb.rs, false) AS same
    FROM spans s
    LEFT JOIN merged ra ON ra.rs <= s.a AND s.a < ra.re
    LEFT JOIN merged rb ON rb.rs <= s.b AND s.b < rb.re
),
ord AS (
    SELECT process_id, t_ AS t, s, rn FROM (
        SELECT process_id, event_datetime AS t_, process_status AS s,
               row_number() OVER (PARTITION BY process_id
                                  ORDER BY event_datetime, process_status NULLS FIRST, content NULLS FIRST) AS rn
        FROM ev)
),
marked AS (
    SELECT *, CASE WHEN rn > 1 AND s IS NOT DISTINCT FROM lag(s) OVER (PARTITION BY process_id ORDER BY rn)
                   THEN 0 ELSE 1 END AS new_run,
           max(rn) OVER (PARTITION BY process_id) AS last_rn
    FROM ord
),
grp AS (SELECT *, sum(new_run) OVER (PARTITION BY process_id ORDER BY rn) AS run_id FROM marked),
blocks AS (
    SELECT process_id, min(t) AS bs, max(t) AS be FROM grp WHERE s = 'BLOCK'
    GROUP BY process_id, run_id HAVING max(rn) < max(last_rn) AND max(t) > min(t)
),
interior AS (SELECT s.process_id, s.kpi, m.rs, m.re FROM spans s JOIN merged m ON s.a < m.rs AND m.re <= s.b)
SELECT i.process_id, i.kpi, i.rs, i.re, b.bs AS block_start, b.be AS block_end
FROM interior i LEFT JOIN blocks b ON b.process_id = i.process_id AND i.rs < b.be AND b.be < i.re
