-- Milestones per process with their hour of day and date.
WITH ev AS (SELECT * FROM process_tracking WHERE process_id IS NOT NULL),
ms AS (
    SELECT e.process_id, r.milestone, min(e.event_datetime) AS reached
    FROM ev e JOIN milestone_rules r ON e.content = r.content AND e.process_status = r.process_status
    GROUP BY ALL
),
piv AS (
    SELECT p.process_id,
           max(CASE WHEN milestone = 'T0' THEN reached END) AS t0, max(CASE WHEN milestone = 'T1' THEN reached END) AS t1,
           max(CASE WHEN milestone = 'T2' THEN reached END) AS t2, max(CASE WHEN milestone = 'T3' THEN reached END) AS t3,
           max(CASE WHEN milestone = 'T4' THEN reached END) AS t4, max(CASE WHEN milestone = 'T5' THEN reached END) AS t5
    FROM (SELECT DISTINCT process_id FROM ev) p LEFT JOIN ms USING (process_id)
    GROUP BY p.process_id
)
SELECT process_id, t0, t1, t2, t3, t4, t5,
       CAST(hour(t0) AS INTEGER) AS t0_hour, CAST(hour(t1) AS INTEGER) AS t1_hour, CAST(hour(t2) AS INTEGER) AS t2_hour,
       CAST(hour(t3) AS INTEGER) AS t3_hour, CAST(hour(t4) AS INTEGER) AS t4_hour, CAST(hour(t5) AS INTEGER) AS t5_hour,
       CAST(t0 AS DATE) AS t0_day, CAST(t1 AS DATE) AS t1_day, CAST(t2 AS DATE) AS t2_day,
       CAST(t3 AS DATE) AS t3_day, CAST(t4 AS DATE) AS t4_day, CAST(t5 AS DATE) AS t5_day
FROM piv
