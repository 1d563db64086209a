-- Valid time per process and status over runs that end at a later event.
WITH ord AS (
    SELECT process_id, event_datetime AS t, process_status AS s,
           row_number() OVER (PARTITION BY process_id
                              ORDER BY event_datetime, process_status NULLS FIRST, content NULLS FIRST) AS rn
    FROM process_tracking WHERE process_id IS NOT NULL AND event_datetime IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN rn > 1 AND s IS NOT DISTINCT FROM lag(s) OVER (PARTITION BY process_id ORDER BY rn)
                   THEN 0 ELSE 1 END AS new_run,
           lead(t) OVER (PARTITION BY process_id ORDER BY rn) AS next_t
    FROM ord
),
grp AS (SELECT *, sum(new_run) OVER (PARTITION BY process_id ORDER BY rn) AS run_id FROM marked),
runs AS (
    SELECT process_id, run_id, min(s) AS s, min(t) AS rs, (array_agg(next_t ORDER BY rn DESC))[1] AS re
    FROM grp GROUP BY process_id, run_id
),
cells AS (
    SELECT DISTINCT CAST(day_id AS TIMESTAMP) + to_hours(h) AS cs, CAST(day_id AS TIMESTAMP) + to_hours(h + 1) AS ce
    FROM valid_ranges, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
v AS (
    SELECT r.process_id, r.run_id, r.s,
           coalesce(sum(CASE WHEN c.cs IS NOT NULL THEN epoch_us(least(r.re, c.ce)) - epoch_us(greatest(r.rs, c.cs)) END), 0)
               AS valid_us
    FROM runs r LEFT JOIN cells c ON c.cs < r.re AND c.ce > r.rs
    WHERE r.re IS NOT NULL
    GROUP BY ALL
)
SELECT process_id, s AS process_status, CAST(count(*) AS INTEGER) AS runs, CAST(sum(valid_us) AS BIGINT) AS valid_us
FROM v GROUP BY ALL
