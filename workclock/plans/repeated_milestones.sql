-- Milestones matched at two or more distinct times by one process.
SELECT e.process_id, r.milestone, count(DISTINCT e.event_datetime) AS matches,
       min(e.event_datetime) AS first_at, max(e.event_datetime) AS last_at
FROM process_tracking e JOIN milestone_rules r ON e.content = r.content AND e.process_status = r.process_status
WHERE e.process_id IS NOT NULL AND e.event_datetime IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT e.event_datetime) >= 2
