-- Earliest time of each milestone rule per process.
WITH ev AS (SELECT * FROM process_tracking WHERE process_id IS NOT NULL),
ms AS (
    SELECT e.process_id, r.milestone, min(e.event_datetime) AS reached
    FROM ev e JOIN milestone_rules r ON e.content = r.content AND e.process_status = r.process_status
    GROUP BY ALL
)
SELECT p.process_id,
       max(CASE WHEN milestone = 'T0' THEN reached END) AS t0,
       max(CASE WHEN milestone = 'T1' THEN reached END) AS t1,
       max(CASE WHEN milestone = 'T2' THEN reached END) AS t2,
       max(CASE WHEN milestone = 'T3' THEN reached END) AS t3,
       max(CASE WHEN milestone = 'T4' THEN reached END) AS t4,
       max(CASE WHEN milestone = 'T5' THEN reached END) AS t5
FROM (SELECT DISTINCT process_id FROM ev) p LEFT JOIN ms USING (process_id)
GROUP BY p.process_id
