-- KPIs over the log as it is and over the log with mended spellings, where the two differ.  Each span is
-- intersected with every valid calendar hour and every blocked run.
WITH spaces AS (
    SELECT string_agg(chr(c::INTEGER), '') AS chars
    FROM (SELECT unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760, 8232, 8233, 8239, 8287, 12288] || range(8192, 8203)) AS c)
),
ev AS (
    SELECT false AS mended, process_id, event_datetime AS t, content, process_status AS s
    FROM process_tracking
    UNION ALL
    SELECT true, nullif(trim(process_id, chars), ''), event_datetime, nullif(upper(trim(content, chars)), ''),
           nullif(upper(trim(process_status, chars)), '')
    FROM process_tracking, spaces
),
ms AS (
    SELECT mended, process_id, milestone, min(t) AS reached
    FROM ev JOIN milestone_rules r ON ev.content = r.content AND s = r.process_status
    WHERE process_id IS NOT NULL AND t IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT a.mended, a.process_id, kpi_name AS kpi, least(a.reached, b.reached) AS lo, greatest(a.reached, b.reached) AS hi,
           CASE WHEN a.reached > b.reached THEN -1 ELSE 1 END AS sgn
    FROM kpi_pairs p
    JOIN ms a ON a.milestone = start_milestone
    JOIN ms b ON b.milestone = end_milestone AND b.process_id = a.process_id AND b.mended = a.mended
),
ord AS (
    SELECT *, row_number() OVER (PARTITION BY mended, process_id ORDER BY t, s NULLS FIRST, content NULLS FIRST) AS rn
    FROM ev WHERE process_id IS NOT NULL AND t IS NOT NULL
),
numbered AS (
    SELECT *, rn - row_number() OVER (PARTITION BY mended, process_id, s ORDER BY rn) AS run,
           max(rn) OVER (PARTITION BY mended, process_id) AS last_rn
    FROM ord
),
blocks AS (
    SELECT mended, process_id, min(t) AS bs, max(t) AS be
    FROM numbered WHERE s = 'BLOCK'
    GROUP BY mended, process_id, run
    HAVING max(rn) < max(last_rn) AND max(t) > min(t)
),
cells AS (
    SELECT DISTINCT CAST(day_id AS TIMESTAMP) + to_hours(h) AS cs, CAST(day_id AS TIMESTAMP) + to_hours(h + 1) AS ce
    FROM valid_ranges, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
span_cells AS (
    SELECT mended, process_id, kpi, greatest(lo, cs) AS x0, least(hi, ce) AS x1
    FROM spans JOIN cells ON cs < hi AND ce > lo
),
gross AS (
    SELECT mended, process_id, kpi, sum(epoch_us(x1) - epoch_us(x0)) AS us FROM span_cells GROUP BY ALL
),
blocked AS (
    SELECT c.mended, c.process_id, kpi, sum(epoch_us(least(x1, be)) - epoch_us(greatest(x0, bs))) AS us
    FROM span_cells c JOIN blocks b ON b.mended = c.mended AND b.process_id = c.process_id AND bs < x1 AND be > x0
    GROUP BY ALL
),
minutes AS (
    SELECT mended, process_id, kpi,
           CAST(sgn * ((coalesce(gross.us, 0) - coalesce(blocked.us, 0) + 30000000) // 60000000) AS INTEGER) AS value
    FROM spans LEFT JOIN gross USING (mended, process_id, kpi) LEFT JOIN blocked USING (mended, process_id, kpi)
),
ids AS (SELECT DISTINCT process_id FROM ev WHERE mended AND process_id IS NOT NULL)
SELECT ids.process_id, kpi_name AS kpi, was.value AS minutes_before, now.value AS minutes_after
FROM ids CROSS JOIN kpi_pairs
LEFT JOIN minutes was ON was.process_id = ids.process_id AND was.kpi = kpi_name AND NOT was.mended
LEFT JOIN minutes now ON now.process_id = ids.process_id AND now.kpi = kpi_name AND now.mended
WHERE was.value IS DISTINCT FROM now.value
