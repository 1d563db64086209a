-- Valid, unblocked time of each span request, intersecting valid hours with merged supplied windows.
WITH cells AS (
    SELECT DISTINCT CAST(day_id AS TIMESTAMP) + to_hours(h) AS cs, CAST(day_id AS TIMESTAMP) + to_hours(h + 1) AS ce
    FROM valid_ranges, unnest(range(valid_range_start_id, valid_range_end)) AS u(h)
    WHERE 0 <= valid_range_start_id AND valid_range_start_id < valid_range_end AND valid_range_end <= 24
),
w AS (
    SELECT process_id, block_start AS s, block_end AS e FROM block_windows
    WHERE process_id IS NOT NULL AND block_start IS NOT NULL AND block_end IS NOT NULL AND block_end > block_start
),
m AS (
    SELECT *, max(e) OVER (PARTITION BY process_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_e
    FROM w
),
g AS (
    SELECT *, sum(CASE WHEN prev_e IS NULL OR s > prev_e THEN 1 ELSE 0 END)
              OVER (PARTITION BY process_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
    FROM m
),
blocks AS (SELECT process_id, min(s) AS bs, max(e) AS be FROM g GROUP BY process_id, island),
req AS (
    SELECT request_id, process_id, least(span_start, span_end) AS lo, greatest(span_start, span_end) AS hi,
           CASE WHEN span_start > span_end THEN -1 ELSE 1 END AS sgn,
           span_start IS NOT NULL AND span_end IS NOT NULL AS ok
    FROM span_requests
),
sc AS (
    SELECT r.request_id, r.process_id, greatest(r.lo, c.cs) AS x0, least(r.hi, c.ce) AS x1
    FROM req r JOIN cells c ON c.cs < r.hi AND c.ce > r.lo WHERE r.ok
),
gross AS (SELECT request_id, sum(epoch_us(x1) - epoch_us(x0)) AS g FROM sc GROUP BY request_id),
blk AS (
    SELECT sc.request_id, sum(epoch_us(least(sc.x1, b.be)) - epoch_us(greatest(sc.x0, b.bs))) AS b
    FROM sc JOIN blocks b ON b.process_id = sc.process_id AND b.bs < sc.x1 AND b.be > sc.x0
    GROUP BY sc.request_id
)
SELECT r.request_id, r.process_id,
       CASE WHEN r.ok THEN CAST(coalesce(g.g, 0) AS BIGINT) END AS gross_us,
       CASE WHEN r.ok THEN CAST(coalesce(b.b, 0) AS BIGINT) END AS blocked_us,
       CASE WHEN r.ok THEN CAST(r.sgn * ((coalesce(g.g, 0) - coalesce(b.b, 0) + 30000000) // 60000000) AS INTEGER) END
           AS minutes
FROM req r LEFT JOIN gross g USING (request_id) LEFT JOIN blk b USING (request_id)
