-- Process ids longer than ten characters or with outer white space.
SELECT process_id, CAST(length(process_id) AS INTEGER) AS id_length,
       process_id <> regexp_replace(process_id, '^\s+|\s+$', '', 'g') AS outer_space,
       count(*) AS log_rows
FROM process_tracking WHERE process_id IS NOT NULL
GROUP BY process_id
HAVING length(process_id) > 10 OR process_id <> regexp_replace(process_id, '^\s+|\s+$', '', 'g')
