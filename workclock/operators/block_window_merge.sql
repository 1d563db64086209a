-- Union of each process's supplied blocked windows; overlapping or touching windows merge.
WITH w AS (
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
)
SELECT process_id, min(s) AS block_start, max(e) AS block_end, CAST(count(*) AS INTEGER) AS windows
FROM g GROUP BY process_id, island
