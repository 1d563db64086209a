-- The ten processes with the most log rows.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, process_id) AS INTEGER) AS rank_no,
       process_id, count(*) AS events
FROM process_tracking WHERE process_id IS NOT NULL
GROUP BY process_id
ORDER BY events DESC, process_id
LIMIT 10
