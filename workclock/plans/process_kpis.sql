-- Net working minutes per process between milestone pairs, computed by
-- intersecting each span with every valid calendar hour and every blocked run.
WITH ev AS (
    SELECT * FROM process_tracking WHERE process_id IS NOT NULL
),
procs AS (SELECT DISTINCT process_id FROM ev),
ms AS (
    SELECT e.process_id, r.milestone, min(e.event_datetime) AS reached
    FROM ev e JOIN milestone_rules r
      ON e.content = r.content AND e.process_status = r.process_status
    WHERE e.event_datetime IS NOT NULL
    GROUP BY ALL
),
piv AS (
    SELECT p.process_id,
           max(CASE WHEN milestone = 'T0' THEN reached END) AS t0,
           max(CASE WHEN milestone = 'T1' THEN reached END) AS t1,
           max(CASE WHEN milestone = 'T2' THEN reached END) AS t2,
           max(CASE WHEN milestone = 'T3' THEN reached END) AS t3,
           max(CASE WHEN milestone = 'T4' THEN reached END) AS t4,
           max(CASE WHEN milestone = 'T5' THEN reached END) AS t5
    FROM procs p LEFT JOIN ms USING (process_id)
    GROUP BY p.process_id
),
ord AS (
    SELECT process_id, event_datetime AS t, process_status AS s,
           row_number() OVER (PARTITION BY process_id
                              ORDER BY event_datetime, process_status NULLS FIRST, content NULLS FIRST) AS rn
    FROM ev WHERE event_datetime IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN rn > 1 AND s IS NOT DISTINCT FROM lag(s) OVER (PARTITION BY process_id ORDER BY rn)
                   THEN 0 ELSE 1 END AS new_run,
           max(rn) OVER (PARTITION BY process_id) AS last_rn
    FROM ord
),
runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY process_id ORDER BY rn) AS run_id FROM marked
),
blocks AS (
    SELECT process_id, min(t) AS bs, max(t) AS be
    FROM runs
    WHERE s = 'BLOCK'
    GROUP BY process_id, run_id
    HAVING max(rn) < max(last_rn) AND max(t) > min(t)
),
cells AS (
    SELECT DISTINCT CAST(day_id AS TIMESTAMP) + to_hours(h) AS cs,
                    CAST(day_id AS TIMESTAMP) + to_hours(h + 1) AS ce
    FROM valid_ranges, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
pairs AS (
    SELECT process_id, 'kpi_t1_t0' AS kpi, t0 AS s_at, t1 AS e_at FROM piv
    UNION ALL SELECT process_id, 'kpi_t2_t0', t0, t2 FROM piv
    UNION ALL SELECT process_id, 'kpi_t3_t0', t0, t3 FROM piv
    UNION ALL SELECT process_id, 'kpi_t5_t4', t4, t5 FROM piv
),
spans AS (
    SELECT process_id, kpi, least(s_at, e_at) AS a, greatest(s_at, e_at) AS b,
           CASE WHEN s_at > e_at THEN -1 ELSE 1 END AS sgn
    FROM pairs WHERE s_at IS NOT NULL AND e_at IS NOT NULL
),
span_cells AS (
    SELECT s.process_id, s.kpi, greatest(s.a, c.cs) AS x0, least(s.b, c.ce) AS x1
    FROM spans s JOIN cells c ON c.cs < s.b AND c.ce > s.a
),
gross AS (
    SELECT process_id, kpi, sum(epoch_us(x1) - epoch_us(x0)) AS g FROM span_cells GROUP BY ALL
),
blocked AS (
    SELECT sc.process_id, sc.kpi,
           sum(epoch_us(least(sc.x1, b.be)) - epoch_us(greatest(sc.x0, b.bs))) AS bl
    FROM span_cells sc JOIN blocks b
      ON b.process_id = sc.process_id AND b.bs < sc.x1 AND b.be > sc.x0
    GROUP BY ALL
),
mins AS (
    SELECT s.process_id, s.kpi,
           CAST(s.sgn * ((coalesce(g.g, 0) - coalesce(bl.bl, 0) + 30000000) // 60000000) AS INTEGER) AS minutes
    FROM spans s
    LEFT JOIN gross g USING (process_id, kpi)
    LEFT JOIN blocked bl USING (process_id, kpi)
)
SELECT p.process_id, p.t0, p.t1, p.t2, p.t3, p.t4, p.t5,
       max(CASE WHEN m.kpi = 'kpi_t1_t0' THEN m.minutes END) AS kpi_t1_t0,
       max(CASE WHEN m.kpi = 'kpi_t2_t0' THEN m.minutes END) AS kpi_t2_t0,
       max(CASE WHEN m.kpi = 'kpi_t3_t0' THEN m.minutes END) AS kpi_t3_t0,
       max(CASE WHEN m.kpi = 'kpi_t5_t4' THEN m.minutes END) AS kpi_t5_t4,
       current_date AS insert_date
FROM piv p LEFT JOIN mins m USING (process_id)
GROUP BY ALL
